"""Latest value per statistic, merges of new releases, and revision histories.

A statistic is identified by ``STATISTIC_KEY``; revisions share the key and
differ in ``released_at``.  The latest row of a key is the greatest release
time, ties going to the larger amount, null amounts last.  It is found with a
``max`` over an ordering struct, a partial aggregate: rows of one key are
combined on the map side, so a key with very many revisions costs one row per
task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grainsilo.functions.ordering import earliest_first, latest_first
from grainsilo.schema import STATISTIC_KEY
from grainsilo.sources.sinks import keep

LATEST_COLUMNS = [*STATISTIC_KEY, "amount", "released_at", "versions"]


def latest_per_key(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per key: amount and released_at of its latest row, and ``versions`` = its rows."""
    key = list(key or STATISTIC_KEY)
    agg = df.groupBy(*key).agg(F.max(latest_first()).alias("_l"), F.count(F.lit(1)).alias("versions"))
    return agg.select(
        *key,
        F.col("_l.amount").alias("amount"),
        F.col("_l.released_at").alias("released_at"),
        "versions",
    )


def merge_latest(target: DataFrame, source_rows: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Merge newly released rows into a latest-value table.

    ``target`` holds one row per key (key, amount, released_at, versions).
    ``source_rows`` are clean rows.  A source row counts when it was released
    after the key's current latest release (or the key is new): new keys are
    inserted, keys with later rows take the latest of them and add their count
    to ``versions``, every other key is left untouched.  Because rows already
    merged are never later than the key's latest release, merging the same
    source again changes nothing.

    The target is only ever the large side of a join with the new rows' keys, so Spark can broadcast a
    small release instead of shuffling the target.
    """
    key = list(key or STATISTIC_KEY)
    touched = target.join(source_rows.select(*key).distinct(), key, "left_semi")
    current = touched.select(*key, F.col("released_at").alias("_current"), F.lit(True).alias("_listed"))
    fresh = source_rows.join(current, key, "left").where(
        F.col("_listed").isNull() | (F.col("released_at") > F.col("_current"))
    )
    updates = keep(latest_per_key(fresh, [*key, "_current", "_listed"]))
    values = ["amount", "released_at", "versions"]
    revised = updates.where(F.col("_listed")).select(*key, F.struct(*values).alias("_new"))
    has_new = F.col("_new").isNotNull()
    merged = target.join(revised, key, "left").select(
        *key,
        *[F.when(has_new, F.col("_new")[c]).otherwise(F.col(c)).alias(c) for c in values[:2]],
        (F.col("versions") + F.coalesce(F.col("_new.versions"), F.lit(0))).alias("versions"),
    )
    return merged.unionByName(updates.where(F.col("_listed").isNull()).select(*key, *values))


def revision_history(clean: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Keys with two or more rows: versions, first/last release times and first/last amounts."""
    key = list(key or STATISTIC_KEY)
    agg = clean.groupBy(*key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(earliest_first()).alias("_first"),
        F.max(latest_first()).alias("_last"),
    )
    return agg.where(F.col("versions") >= 2).select(
        *key,
        "versions",
        F.col("_first.released_at").alias("first_released_at"),
        F.col("_last.released_at").alias("last_released_at"),
        (-F.col("_first.neg_amount")).alias("first_amount"),
        F.col("_last.amount").alias("last_amount"),
    )


def validity_periods(clean: DataFrame, key: list[str] | None = None) -> DataFrame:
    """From when to when each published amount was the valid one: key, amount, valid_from, valid_to (null: still valid).

    Rows of a key released at the same time are one release, of their largest amount.  Releases in a row that repeat the amount are one
    period; an amount that returns after another one begins a new period.
    """
    key = list(key or STATISTIC_KEY)
    releases = clean.groupBy(*key, "released_at").agg(F.max("amount").alias("amount"))
    order = Window.partitionBy(*key).orderBy("released_at")
    before = F.lag(F.struct("amount")).over(order)
    changed = releases.withColumn("_before", before).where(F.col("_before").isNull() | ~F.col("_before.amount").eqNullSafe(F.col("amount")))
    return changed.select(*key, "amount", F.col("released_at").alias("valid_from"), F.lead("released_at").over(order).alias("valid_to"))
