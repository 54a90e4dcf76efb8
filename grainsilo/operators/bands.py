"""Production bands and the production trend summary.

Cuts are global quantiles of the selected production amounts.  They are
computed as a one-row aggregate and applied to every row through a scalar
subquery, so no join (and no cross join) is planned: Spark evaluates the
subquery once and uses its value as a constant in the same projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainsilo.operators.ranking import quantiles
from grainsilo.schema import BAND_LABELS, BAND_PROBABILITIES


def band_cuts(
    series: DataFrame, column: str = "amount", probs=BAND_PROBABILITIES, rel_err: float = 0.01
) -> DataFrame:
    """One row ``(low_cut, high_cut)``; ``rel_err=0`` gives exact cuts.  No rows gives nulls."""
    return quantiles(series, column, list(probs), ["low_cut", "high_cut"], rel_err)


def band_of(value: Column, low: Column, high: Column, labels=BAND_LABELS) -> Column:
    """``value <= low`` -> first label; ``value <= high`` -> second; else third.  A value equal
    to a cut goes to the lower band; a null value has no band."""
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(value <= low, F.lit(labels[0]))
        .when(value <= high, F.lit(labels[1]))
        .otherwise(F.lit(labels[2]))
    )


def apply_bands(df: DataFrame, cuts: DataFrame, column: str = "amount", out: str = "band") -> DataFrame:
    """Add the band of ``column`` against the one-row ``cuts`` (low_cut, high_cut)."""
    pair = cuts.select(F.struct("low_cut", "high_cut").alias("cuts")).scalar()
    return df.withColumn(out, band_of(F.col(column), pair.getField("low_cut"), pair.getField("high_cut")))


def grouped_bands(df: DataFrame, keys: list[str], column: str = "amount", probs=BAND_PROBABILITIES, rel_err: float = 0.01) -> DataFrame:
    """Add low_cut, high_cut and band against the cuts of each group of ``keys``.

    The cuts come from a mergeable sketch ten times as fine as ``rel_err``, so no group is sorted whole.
    """
    accuracy = int(round(10 / rel_err))
    cuts = df.groupBy(*keys).agg(F.percentile_approx(column, list(probs), accuracy).alias("_q"))
    cut = df.join(cuts, keys).withColumns({"low_cut": F.col("_q")[0], "high_cut": F.col("_q")[1]}).drop("_q")
    return cut.withColumn("band", band_of(F.col(column), F.col("low_cut"), F.col("high_cut")))


def production_bands(series: DataFrame, rel_err: float = 0.01) -> DataFrame:
    """Every production row with its Low / Medium / High band against the global cuts."""
    return apply_bands(series, band_cuts(series, rel_err=rel_err))


def band_summary(banded: DataFrame) -> DataFrame:
    """Per (year, grain group, geography): mean amount and the number of High and Low rows.

    Medium rows are not counted.  Output columns: year, commodity, region,
    avg_production, high_count, low_count.
    """
    return banded.groupBy("year", "commodity_group", "geography").agg(
        F.avg("amount").alias("avg_production"),
        F.count(F.when(F.col("band") == BAND_LABELS[2], 1)).alias("high_count"),
        F.count(F.when(F.col("band") == BAND_LABELS[0], 1)).alias("low_count"),
    ).select(
        "year",
        F.col("commodity_group").alias("commodity"),
        F.col("geography").alias("region"),
        "avg_production",
        "high_count",
        "low_count",
    )
