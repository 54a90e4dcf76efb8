"""Exact ranks and quantiles without sending a whole table to one task.

``prefix_sums`` gives every row of a table the total weight of all rows before
it in a global order.  Rows are range-partitioned on the order (each partition
holds one contiguous slice), the per-partition totals - one small row per
partition - are turned into offsets, and each partition adds its own running
sum.  Only the offsets table, whose size is the number of partitions, is ever
broadcast.  The range-partitioned table is checkpointed once so both uses of the
partition ids see the same slices, even after a lost executor.

Exact quantiles and the exact-size split are built on it.  Both first collapse
equal values into (value, count) pairs, so one value repeated across a third of
the table costs one row here.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainsilo.sources.sinks import cut_lineage

# Copies of one distinct row are re-expanded in chunks of this size, spread over tasks.
EXPANSION_CHUNK = 100_000


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def prefix_sums(
    df: DataFrame, order_cols: list[str], weight: str, partitions: int | None = None
) -> DataFrame:
    """Add ``_before`` (weight of all rows strictly before, in ``order_cols`` order) and ``_total``.

    ``order_cols`` must identify rows uniquely; ties would be ordered arbitrarily.
    """
    n = _partitions(df, partitions)
    ranged = cut_lineage(df.repartitionByRange(n, *order_cols).withColumn("_part", F.spark_partition_id()))
    sizes = ranged.groupBy("_part").agg(F.sum(weight).alias("_part_weight"))
    # One row per partition: a window without partitioning is bounded by the partition count.
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_part_weight").over(running), F.lit(0)).alias("_offset"),
        F.sum("_part_weight").over(Window.partitionBy()).alias("_total"),
    )
    inside = Window.partitionBy("_part").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn("_before", F.col("_offset") + F.coalesce(F.sum(weight).over(inside), F.lit(0)))
        .drop("_offset", "_part")
    )


def _share_of(p: float, total: Column) -> Column:
    """``p * total`` in exact decimal arithmetic, so 0.33 * 100 is exactly 33."""
    return F.lit(Decimal(str(p))) * total.cast("decimal(38,0)")


def exact_quantiles(df: DataFrame, column: str, probs: list[float], names: list[str], weight: str | None = None) -> DataFrame:
    """One row: for each p the smallest value v with at least p*n non-null values <= v.

    A row counts as often as the whole number in ``weight`` says.  Empty input (or only nulls) gives one row of nulls.
    """
    rows = F.sum(weight) if weight else F.count(F.lit(1))
    values = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_v")).agg(rows.alias("_w"))
    ranked = prefix_sums(values, ["_v"], "_w")
    reached = F.col("_before") + F.col("_w")
    return ranked.agg(
        *[F.min(F.when(reached >= _share_of(p, F.col("_total")), F.col("_v"))).alias(name) for p, name in zip(probs, names)]
    )


def approx_quantiles(
    df: DataFrame, column: str, probs: list[float], names: list[str], rel_err: float = 0.01
) -> DataFrame:
    """One row of approximate quantiles (mergeable Greenwald-Khanna sketch), each an actual value.

    Each result's rank is within ``rel_err * n`` of ``p * n``; the sketch is merged
    across tasks, so memory stays bounded whatever the table size.  It is ten times as fine
    as asked, since merging adds to its error.
    """
    accuracy = max(1, int(round(10.0 / rel_err))) if rel_err > 0 else 1_000_000
    q = F.percentile_approx(F.col(column), list(probs), accuracy)
    return df.agg(q.alias("_q")).select(*[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def quantiles(
    df: DataFrame, column: str, probs: list[float], names: list[str], rel_err: float = 0.01
) -> DataFrame:
    """Approximate quantiles, or exact ones when ``rel_err`` is 0."""
    if rel_err == 0:
        return exact_quantiles(df, column, probs, names)
    return approx_quantiles(df, column, probs, names, rel_err)


def keyed_split(df: DataFrame, keys: list[str], test: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``is_test``: a seeded hash of the keys decides the side.

    Rows with equal keys share a side, and the side depends only on the keys and
    the seed, never on partitioning or row order.
    """
    scale = 1_000_000
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(scale))
    return df.withColumn("is_test", bucket < F.lit(int(round(test * scale))))


def exact_size_split(df: DataFrame, test: float = 0.2, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """Add ``is_test`` to exactly ``ceil(test * n)`` of the n rows.

    Rows are ordered by a seeded hash of all their columns (then the columns
    themselves), and the first ``ceil(test * n)`` rows in that order are test rows.
    Equal rows are interchangeable, so the split is counted per distinct row: a
    distinct row with m copies contributes its first copies until the test size
    is reached.  The result is the same whatever the partitioning.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    counted = counted.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]))
    ranked = prefix_sums(counted, ["_h", *cols], "_m", partitions)
    wanted = F.ceil(_share_of(test, F.col("_total"))).cast("long")
    ranked = ranked.withColumn(
        "_test_copies", F.greatest(F.lit(0), F.least(F.col("_m"), wanted - F.col("_before")))
    )
    return expand_copies(ranked, "_m", "_test_copies").select(*cols, "is_test")


def expand_copies(df: DataFrame, count_col: str, test_col: str, chunk: int = EXPANSION_CHUNK) -> DataFrame:
    """Turn each (row, m copies, t test copies) into m rows, the first t flagged ``is_test``.

    Copies are generated in chunks spread across tasks by a hash of the row and
    chunk, so a row repeated across a large share of the table is not expanded by
    one task alone.
    """
    chunked = df.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col(count_col) - 1) / chunk).cast("long")))
    )
    keys = [c for c in df.columns]
    spread = chunked.repartition(*[F.col(c) for c in keys], F.col("_chunk"))
    lo = F.col("_chunk") * chunk + 1
    hi = F.least(F.col(count_col), (F.col("_chunk") + 1) * chunk)
    copies = spread.withColumn("_copy", F.explode(F.sequence(lo, hi)))
    return copies.withColumn("is_test", F.col("_copy") <= F.col(test_col))


def dominance_counts(df: DataFrame, key: str, x: str, y: str, partitions: int | None = None) -> DataFrame:
    """For every row: how many rows have a greater ``x`` and a smaller ``y`` (``x`` unique).

    A distributed merge-sort count.  Rows are ranked by ``x``; at level L the
    ranks form blocks of 2^(L+1), and each row of a block's lower half counts the
    rows of the upper half with smaller ``y`` - a running count over the block in
    ``y`` order, done for all blocks at once by ``prefix_sums``.  Summed over the
    log2(n) levels this counts every dominating row exactly once, and no pair of
    rows is ever formed.  Returns (key, count) for every row.
    """
    cols = list(dict.fromkeys([key, x, y]))
    ranked = prefix_sums(df.select(*cols).withColumn("_one", F.lit(1)), [x], "_one", partitions)
    ranked = cut_lineage(ranked.select(key, y, F.col("_before").alias("_rank"), F.col("_total").alias("_n")))
    total = ranked.select(F.max("_n")).first()[0] or 0
    counts = ranked.select(key, F.lit(0).cast("long").alias("_count"))
    level = 0
    while (1 << level) < total:
        staged = ranked.select(
            key,
            y,
            "_rank",
            F.shiftright(F.col("_rank"), level + 1).alias("_block"),
            (F.shiftright(F.col("_rank"), level) % 2).alias("_upper"),
        )
        # At equal y, lower-half rows sort before upper-half rows, so only strictly smaller y counts.
        run = prefix_sums(staged, ["_block", y, "_upper", "_rank"], "_upper", partitions)
        starts = run.groupBy("_block").agg(F.min("_before").alias("_start"))
        level_counts = (
            run.where(F.col("_upper") == 0)
            .join(starts, "_block")
            .select(key, (F.col("_before") - F.col("_start")).alias("_count"))
        )
        counts = counts.unionByName(level_counts)
        level += 1
    return counts.groupBy(key).agg(F.sum("_count").alias("count"))
