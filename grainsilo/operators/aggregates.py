"""Grouped totals and the production/demand pivot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``row_count``."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def grouped_sum(df: DataFrame, keys: list[str], value: str = "amount", out: str = "total") -> DataFrame:
    """Sum of ``value`` per group; nulls ignored, null when every value is null."""
    return df.groupBy(*keys).agg(F.sum(value).alias(out))


def pivot_complete(
    df: DataFrame,
    keys: list[str],
    category: str,
    value: str,
    categories: dict[str, str],
) -> DataFrame:
    """One row per key with one column per category total, keeping keys where all are non-null.

    ``categories`` maps category value -> output column.  The values are given,
    so Spark needs no extra job to discover them, and every column exists even
    when a category never occurs.  Each total is a conditional sum in a single
    aggregate.
    """
    aggs = [F.sum(F.when(F.col(category) == name, F.col(value))).alias(out) for name, out in categories.items()]
    outs = list(categories.values())
    return df.groupBy(*keys).agg(*aggs).dropna(how="any", subset=outs)
