"""Feature building: month expansion, cyclical encodings, label codes, forecast grids.

Label codes are computed as small aggregates (one row per distinct label) and
joined back; the distinct-label table is tiny next to the rows it codes, and
the join is left to Spark, which broadcasts it when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainsilo.functions.calendar import cyclical, month_from_name
from grainsilo.operators.ranking import prefix_sums


def expand_to_months(df: DataFrame, month: str = "month") -> DataFrame:
    """Repeat every row for months 1-12 (values copied, not divided)."""
    return df.withColumn(month, F.explode(F.sequence(F.lit(1), F.lit(12))))


def cyclical_encode(df: DataFrame, column: str = "month", period: int = 12, digits: int = 2) -> DataFrame:
    """Add ``sin_<column>`` and ``cos_<column>``: rounded sine and cosine of 2*pi*column/period."""
    return df.withColumn(f"sin_{column}", cyclical(column, "sin", period, digits)).withColumn(
        f"cos_{column}", cyclical(column, "cos", period, digits)
    )


def alphabetical_codes(df: DataFrame, column: str, out: str = "code") -> DataFrame:
    """One row per distinct non-null label: its 0-based position in code-point order (int)."""
    labels = df.where(F.col(column).isNotNull()).select(column).distinct().withColumn("_one", F.lit(1))
    return prefix_sums(labels, [column], "_one").select(column, F.col("_before").cast("int").alias(out))


def frequency_index(df: DataFrame, column: str, out: str = "index", count_col: str = "rows") -> DataFrame:
    """One row per distinct non-null label: row count and 0-based rank by count, most frequent
    first, ties in code-point order; the index is a double like an ML label index."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_col))
    ordered = counts.withColumns({"_fewer": -F.col(count_col), "_one": F.lit(1)})
    return prefix_sums(ordered, ["_fewer", column], "_one").select(column, count_col, F.col("_before").cast("double").alias(out))


def add_codes(df: DataFrame, codes: DataFrame, column: str) -> DataFrame:
    """Join a label-code table onto ``df`` by ``column``."""
    return df.join(codes, column, "left")


def price_training_set(history: DataFrame) -> DataFrame:
    """Each (year, commodity, amount) copied to months 1-12, with commodity_index and month encodings."""
    codes = alphabetical_codes(history, "commodity", "commodity_index")
    expanded = cyclical_encode(expand_to_months(add_codes(history, codes, "commodity")))
    return expanded.select("year", "month", "commodity", "commodity_index", "sin_month", "cos_month", "amount")


def calendar_months(as_of: str):
    """Array of the 12 month-start dates of the calendar year after ``as_of``."""
    start = F.make_date(F.year(F.lit(as_of).cast("date")) + 1, F.lit(1), F.lit(1))
    return F.sequence(start, F.add_months(start, 11), F.expr("interval 1 month"))


def forecast_calendar(spark: SparkSession, as_of: str) -> DataFrame:
    """The 12 month starts of the calendar year after ``as_of``: (year, month)."""
    return (
        spark.range(1)
        .select(F.explode(calendar_months(as_of)).alias("month_start"))
        .select(F.year("month_start").cast("int").alias("year"), F.month("month_start").cast("int").alias("month"))
    )


def forecast_grid(training: DataFrame, as_of: str) -> DataFrame:
    """Every commodity of the training set times every month of the year after ``as_of``.

    Each (commodity, code) row generates its 12 months, so no join is needed;
    commodities without history have no training rows and get no grid rows.
    """
    commodities = training.select("commodity", "commodity_index").distinct()
    grid = commodities.select(
        "commodity", "commodity_index", F.explode(calendar_months(as_of)).alias("month_start")
    ).select(
        F.year("month_start").cast("int").alias("year"),
        F.month("month_start").cast("int").alias("month"),
        "commodity",
        "commodity_index",
    )
    return cyclical_encode(grid).select("year", "month", "commodity", "commodity_index", "sin_month", "cos_month")


def monthly_periods(clean: DataFrame) -> DataFrame:
    """Distinct month-name periods of monthly clean rows with their month number and encodings."""
    months = (
        clean.where(F.col("frequency") == "Monthly")
        .select("period")
        .distinct()
        .withColumn("month", month_from_name("period"))
        .where(F.col("month").isNotNull())
    )
    return cyclical_encode(months).select("period", "month", "sin_month", "cos_month")
