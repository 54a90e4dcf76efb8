"""Data-quality profiles and checks of the raw and clean statistics.

Profiles aggregate first and join later: counts are combined on the map side,
and only the (small) aggregated rows meet the dimension tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grainsilo.operators.cleaning import drop_duplicate_rows, equal_rows_together, trim_strings
from grainsilo.operators.ranking import quantiles
from grainsilo.schema import STATISTIC_KEY
from grainsilo.sources.sinks import keep as stored


def iqr_fences(df: DataFrame, column: str = "amount", k: float = 1.5, rel_err: float = 0.01) -> DataFrame:
    """One row: q1, q3, iqr, lower_fence, upper_fence of the non-null values of ``column``.

    ``rel_err=0`` gives exact quartiles; otherwise the quartiles come from a
    mergeable sketch with that rank error.  All nulls when there are no values.
    """
    q = quantiles(df, column, [0.25, 0.75], ["q1", "q3"], rel_err)
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        F.col("q1").cast("double").alias("q1"),
        F.col("q3").cast("double").alias("q3"),
        iqr.cast("double").alias("iqr"),
        (F.col("q1") - F.lit(k) * iqr).cast("double").alias("lower_fence"),
        (F.col("q3") + F.lit(k) * iqr).cast("double").alias("upper_fence"),
    )


def iqr_outliers(
    df: DataFrame, column: str = "amount", k: float = 1.5, rel_err: float = 0.01, keep: str = "outliers"
) -> DataFrame:
    """Rows strictly outside the fences (``keep="outliers"``) or the rest (``keep="inliers"``).

    Null values are never outliers.  The fences are one scalar subquery, so every
    row is compared with the same pair of quartiles.  The rows are stored first: fences
    and comparison both need them, and would each compute them anew.
    """
    df = stored(df)
    fences = iqr_fences(df, column, k, rel_err).select(F.struct("lower_fence", "upper_fence").alias("f")).scalar()
    value = F.col(column)
    outside = (value < fences.getField("lower_fence")) | (value > fences.getField("upper_fence"))
    if keep == "outliers":
        return df.where(value.isNotNull() & outside)
    if keep == "inliers":
        return df.where(value.isNull() | ~outside)
    raise ValueError("keep must be 'outliers' or 'inliers'")


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: null_rows, blank_rows (empty or white-space-only text), rows.

    A single scan and a single one-row aggregate; the columns are then unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        aggs.append(F.count(F.when(F.col(f.name).isNull(), 1)).alias(f"n_{f.name}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count(F.when(F.col(f.name).rlike(r"^\s*$"), 1)).alias(f"b_{f.name}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"b_{f.name}"))
    counts = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"n_{f.name}").alias("null_rows"),
                F.col(f"b_{f.name}").alias("blank_rows"),
            )
            for f in df.schema.fields
        ]
    )
    return counts.select(F.inline(entries), F.col("_rows").alias("rows"))


def duplicate_row_report(raw: DataFrame, group: str = "commodity_id") -> DataFrame:
    """Per ``group``: rows, exact_repeats (rows - distinct rows) and trim_repeats
    (distinct rows - distinct rows after trimming outer spaces).

    Like in ``drop_duplicate_rows``, rows move to their partition before they are compared.
    """
    cols, rows = raw.columns, raw.count()
    distinct_rows = equal_rows_together(raw, rows).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    exact = distinct_rows.groupBy(group).agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("_distinct")
    )
    trimmed = (
        drop_duplicate_rows(trim_strings(distinct_rows.select(*cols)), rows)
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("_distinct_trimmed"))
    )
    return exact.join(trimmed, group).select(
        group,
        "rows",
        (F.col("rows") - F.col("_distinct")).alias("exact_repeats"),
        (F.col("_distinct") - F.col("_distinct_trimmed")).alias("trim_repeats"),
    )


def grouped_quantiles(clean: DataFrame, keys: list[str], rel_err: float = 0.01) -> DataFrame:
    """Per group with a non-null amount: n, median and p90 from a mergeable sketch.

    The sketch is ten times as fine as asked, since merging adds to its error.
    """
    accuracy = max(1, int(round(10.0 / rel_err)))
    return (
        clean.where(F.col("amount").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("amount", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select(*keys, "n", F.col("_q")[0].alias("median"), F.col("_q")[1].alias("p90"))
    )


def approx_distinct_statistics(raw: DataFrame, group: str = "commodity_id", rsd: float = 0.01) -> DataFrame:
    """Per ``group``: HyperLogLog++ estimate of distinct statistic keys, and the exact row count.

    A key with a null year counts as its own key.  ``rsd=0.01`` keeps the
    estimate well within 5% of the true count.
    """
    key_cols = [c for c in STATISTIC_KEY if c != group]
    key = F.struct(*[F.col(c) for c in key_cols])
    return raw.groupBy(group).agg(
        F.approx_count_distinct(key, rsd).alias("statistics"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


def mixed_unit_series(clean: DataFrame) -> DataFrame:
    """(commodity_id, attribute_id, year) reported in two or more units: units and rows.

    Two partial aggregates instead of a distinct count: the first collapses
    rows per unit, the second counts units.
    """
    per_unit = clean.groupBy("commodity_id", "attribute_id", "year", "unit_id").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    return (
        per_unit.groupBy("commodity_id", "attribute_id", "year")
        .agg(F.count(F.lit(1)).alias("units"), F.sum("_rows").alias("rows"))
        .where(F.col("units") >= 2)
    )


# Dimension checks: (dimension name, id column, text column in observations, table, id, text).
DIMENSIONS = (
    ("commodity", "commodity_id", "commodity", "commodities", "commodity_id", "commodity"),
    ("attribute", "attribute_id", "attribute", "attributes", "attribute_id", "attribute"),
    ("unit", "unit_id", "unit", "units", "unit_id", "unit"),
    ("geography", "geography_id", "geography", "geographies", "geography_id", "geography"),
)


def _observed_pairs(raw: DataFrame) -> DataFrame:
    """(dimension, id, observed, rows) over all four dimensions from one scan of ``raw``."""
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("dimension"),
                F.col(id_col).cast("long").alias("id"),
                F.col(text_col).alias("observed"),
            )
            for name, id_col, text_col, *_ in DIMENSIONS
        ]
    )
    return (
        raw.select(F.inline(entries))
        .groupBy("dimension", "id", "observed")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _canonical(dimension_tables: dict[str, DataFrame]) -> DataFrame:
    parts = None
    for name, _id_col, _text_col, table, dim_id, dim_text in DIMENSIONS:
        part = dimension_tables[table].select(
            F.lit(name).alias("dimension"), F.col(dim_id).cast("long").alias("id"), F.col(dim_text).alias("canonical")
        )
        parts = part if parts is None else parts.unionByName(part)
    return parts


def dimension_text_mismatches(raw: DataFrame, dimension_tables: dict[str, DataFrame]) -> DataFrame:
    """(dimension, id, observed) whose text differs from the canonical text of the id.

    Exact comparison: padding, case and Unicode form count.  A null observed text
    or an id missing from its table is a mismatch.  ``rows`` counts raw rows.
    """
    observed = _observed_pairs(raw)
    joined = observed.join(_canonical(dimension_tables), ["dimension", "id"], "left")
    return joined.where(~F.col("observed").eqNullSafe(F.col("canonical")) | F.col("canonical").isNull()).select(
        "dimension", "id", "observed", "canonical", "rows"
    )


def orphan_ids(raw: DataFrame, dimension_tables: dict[str, DataFrame]) -> DataFrame:
    """(id_column, id) values of the raw statistics absent from their dimension table, with row counts."""
    entries = F.array(
        *[
            F.struct(F.lit(id_col).alias("id_column"), F.col(id_col).cast("long").alias("id"))
            for _name, id_col, *_ in DIMENSIONS
        ]
    )
    used = raw.select(F.inline(entries)).groupBy("id_column", "id").agg(F.count(F.lit(1)).alias("rows"))
    listed = None
    for _name, id_col, _text, table, dim_id, _dim_text in DIMENSIONS:
        part = dimension_tables[table].select(F.lit(id_col).alias("id_column"), F.col(dim_id).cast("long").alias("id"))
        listed = part if listed is None else listed.unionByName(part)
    return used.join(listed, ["id_column", "id"], "left_anti").where(F.col("id").isNotNull())
