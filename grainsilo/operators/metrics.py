"""Model scores as one-row DataFrames, computed by Spark aggregates.

Regression scores are a single aggregate over the scored rows.  Classification
scores first reduce the rows to a confusion table (one row per true/predicted
pair, at most classes^2 rows), and everything after that works on that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Smallest denominator of the percentage error, so a zero label does not divide by zero.
MAPE_FLOOR = 2.22e-16


def regression_metrics(df: DataFrame, label: str, prediction: str, by: str | None = None) -> DataFrame:
    """One row: test_rows, mse, rmse, mape (percent), r2 (null when labels are constant).

    With ``by``, a text column, one row per value of it and one named 'All' over all rows; none without rows.
    """
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    groups = df.rollup(by) if by else df.groupBy()
    name = [F.when(F.grouping(by) == 1, F.lit("All")).otherwise(F.col(by)).alias("_name")] if by else []
    scored = groups.agg(
        *name,
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((y - p) * (y - p)).alias("mse"),
        (F.lit(100.0) * F.avg(F.abs(y - p) / F.greatest(F.abs(y), F.lit(MAPE_FLOOR)))).alias("mape"),
        F.var_pop(y).alias("_var"),
    )
    return scored.select(
        *([F.col("_name").alias(by)] if by else []),
        "test_rows",
        "mse",
        F.sqrt("mse").alias("rmse"),
        "mape",
        F.when(F.col("_var") > 0, F.lit(1.0) - F.col("mse") / F.col("_var")).alias("r2"),
    )


def classification_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: test_rows, accuracy, support-weighted F1 (per class 2TP / (2TP + FP + FN))."""
    confusion = df.groupBy(F.col(label).alias("_y"), F.col(prediction).alias("_p")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    truth = confusion.groupBy(F.col("_y").alias("_c")).agg(
        F.sum("_n").alias("_support"), F.sum(F.when(F.col("_y") == F.col("_p"), F.col("_n"))).alias("_tp")
    )
    predicted = confusion.groupBy(F.col("_p").alias("_c")).agg(F.sum("_n").alias("_predicted"))
    per_class = truth.join(predicted, "_c", "full").select(
        F.coalesce("_support", F.lit(0)).alias("_support"),
        F.coalesce("_tp", F.lit(0)).alias("_tp"),
        F.coalesce("_predicted", F.lit(0)).alias("_predicted"),
    )
    # 2TP + FP + FN = support + predicted.
    f1 = F.when(
        (F.col("_support") + F.col("_predicted")) > 0,
        F.lit(2.0) * F.col("_tp") / (F.col("_support") + F.col("_predicted")),
    ).otherwise(F.lit(0.0))
    totals = per_class.agg(
        F.sum("_support").alias("_total"),
        F.sum("_tp").alias("_correct"),
        F.sum(F.col("_support") * f1).alias("_weighted"),
    )
    return totals.select(
        F.coalesce(F.col("_total"), F.lit(0)).cast("long").alias("test_rows"),
        (F.col("_correct") / F.col("_total")).alias("accuracy"),
        (F.col("_weighted") / F.col("_total")).alias("weighted_f1"),
    )
