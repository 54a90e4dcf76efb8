"""Baseline predictions, chart tables, encodings and label codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grainsilo.functions.calendar import month_from_name
from grainsilo.operators import bands, features, metrics, reports, selection
from grainsilo.plans.analysis import (
    EXACT_TRENDS_CTE_SQL,
    PIVOT_CTE_SQL,
    production_demand_pivot_of,
    production_trends_of,
)
from grainsilo.plans.cleaning import CLEAN_CTE_SQL, clean_table
from grainsilo.schema import DEFAULT_AS_OF, MAIN_GRAINS, NATIONAL_GEOGRAPHY


def monthly_national_prices(clean: DataFrame, commodities=MAIN_GRAINS) -> DataFrame:
    """Monthly national price rows of the main grains with a month-name period: commodity, month, amount."""
    return (
        clean.where(
            F.col("commodity").isin(list(commodities))
            & (F.col("frequency") == "Monthly")
            & (F.col("geography") == NATIONAL_GEOGRAPHY)
            & F.col("attribute").contains("Price")
            & F.col("amount").isNotNull()
        )
        .withColumn("month", month_from_name("period"))
        .where(F.col("month").isNotNull())
        .select("commodity", "month", "amount")
    )


def standin_price_forecast_of(clean: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return (
        monthly_national_prices(clean)
        .groupBy("commodity", "month")
        .agg(F.avg("amount").alias("predicted_price"))
        .select(
            (F.year(F.lit(as_of).cast("date")) + 1).cast("int").alias("year"),
            "month",
            "commodity",
            "predicted_price",
        )
    )


def standin_price_forecast(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Baseline forecast: each main grain's mean observed national monthly price, dated next year."""
    return standin_price_forecast_of(clean_table(spark, base_dir), as_of)


def observed_price_seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed monthly price profile per main grain: rows, mean, range and deviation from
    the mean of the grain's monthly means."""
    per_month = (
        monthly_national_prices(clean_table(spark, base_dir))
        .groupBy("commodity", "month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("amount").alias("avg_price"),
            F.min("amount").alias("min_price"),
            F.max("amount").alias("max_price"),
        )
    )
    return per_month.withColumn(
        "deviation", F.col("avg_price") - F.avg("avg_price").over(Window.partitionBy("commodity"))
    )


def standin_demand_predictions_of(clean: DataFrame) -> DataFrame:
    pivot = production_demand_pivot_of(clean)
    return pivot.withColumn("predicted_demand", F.avg("demand").over(Window.partitionBy("commodity")))


def standin_demand_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baseline demand predictions: every pivot row predicted by its commodity's mean demand."""
    return standin_demand_predictions_of(clean_table(spark, base_dir))


def regression_metrics_standin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regression scores of the mean-demand baseline over all pivot rows."""
    return metrics.regression_metrics(standin_demand_predictions(spark, base_dir), "demand", "predicted_demand")


def classification_metrics_standin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of predicting each grain group's most common exact band."""
    series = selection.production_series(clean_table(spark, base_dir))
    banded = bands.production_bands(series, rel_err=0.0)
    counts = banded.groupBy("commodity_group", "band").agg(F.count(F.lit(1)).alias("_n"))
    # Most rows first, ties to the alphabetically first band: min of (-count, band).
    common = counts.groupBy("commodity_group").agg(
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col("band").alias("band"))).alias("_best")
    ).select("commodity_group", F.col("_best.band").alias("predicted_band"))
    predicted = banded.join(common, "commodity_group")
    return metrics.classification_metrics(predicted, "band", "predicted_band")


def _forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return standin_price_forecast(spark, base_dir)


def _demand(spark: SparkSession, base_dir: str) -> DataFrame:
    return standin_demand_predictions(spark, base_dir)


def _trends(spark: SparkSession, base_dir: str) -> DataFrame:
    return production_trends_of(clean_table(spark, base_dir), rel_err=0.0)


def price_trend_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per grain: mean, lowest and peak baseline forecast price."""
    return reports.price_trend_summary(_forecast(spark, base_dir))


def price_seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per grain and month: baseline price, deviation from the grain's mean, and spread."""
    return reports.price_seasonality(_forecast(spark, base_dir))


def monthly_average_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean baseline forecast price per month and grain."""
    return reports.monthly_average_price(_forecast(spark, base_dir))


def production_vs_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production and demand series per year and grain."""
    return reports.production_vs_demand(_demand(spark, base_dir))


def stacked_predicted_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baseline predicted demand with its running total across grains within each year."""
    return reports.stacked_predicted_demand(_demand(spark, base_dir))


def actual_vs_predicted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly production, demand and baseline predicted demand."""
    return reports.actual_vs_predicted(_demand(spark, base_dir))


def production_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each grain's share of the year's production in the exact-cut trends table."""
    return reports.production_share(_trends(spark, base_dir))


def average_production_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean production per grain and year in the exact-cut trends table."""
    return reports.average_production_trend(_trends(spark, base_dir))


def band_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per grain: mean production and total High and Low counts in the exact-cut trends table."""
    return reports.band_frequency(_trends(spark, base_dir))


def cyclical_month_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct month-name periods of monthly clean rows with month number, sine and cosine."""
    return features.monthly_periods(clean_table(spark, base_dir))


def alphabetical_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct clean commodity texts with 0-based codes in code-point order."""
    return features.alphabetical_codes(clean_table(spark, base_dir), "commodity", "code")


def frequency_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct clean commodity texts with row counts and 0-based frequency rank (double)."""
    return features.frequency_index(clean_table(spark, base_dir), "commodity", "commodity_index", "rows")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_MONTHS = "['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec']"
_MONTHLY_PRICES_CTE_SQL = f"""{CLEAN_CTE_SQL},
monthly AS (
  SELECT commodity, CAST(nullif(list_position({_MONTHS}, period), 0) AS INTEGER) AS month, amount FROM clean
  WHERE commodity IN ('Oats', 'Corn', 'Barley', 'Sorghum') AND frequency = 'Monthly'
    AND geography = 'United States' AND contains(attribute, 'Price') AND amount IS NOT NULL
    AND nullif(list_position({_MONTHS}, period), 0) IS NOT NULL
),
forecast AS (
  SELECT 2026 AS year, month, commodity, avg(amount) AS predicted_price FROM monthly GROUP BY commodity, month
)"""
STANDIN_PRICE_FORECAST_SQL = f"WITH {_MONTHLY_PRICES_CTE_SQL} SELECT * FROM forecast"
OBSERVED_PRICE_SEASONALITY_SQL = f"""
WITH {_MONTHLY_PRICES_CTE_SQL},
per AS (
  SELECT commodity, month, count(*) AS rows, avg(amount) AS avg_price, min(amount) AS min_price,
         max(amount) AS max_price
  FROM monthly GROUP BY 1, 2
)
SELECT *, avg_price - avg(avg_price) OVER (PARTITION BY commodity) AS deviation FROM per
"""
PRICE_TREND_SUMMARY_SQL = f"""
WITH {_MONTHLY_PRICES_CTE_SQL}
SELECT commodity, avg(predicted_price) AS avg_price, min(predicted_price) AS min_price,
       max(predicted_price) AS max_price
FROM forecast GROUP BY 1
"""
PRICE_SEASONALITY_SQL = f"""
WITH {_MONTHLY_PRICES_CTE_SQL}
SELECT commodity, month, predicted_price,
       predicted_price - avg(predicted_price) OVER (PARTITION BY commodity) AS deviation,
       max(predicted_price) OVER (PARTITION BY commodity) - min(predicted_price) OVER (PARTITION BY commodity) AS spread
FROM forecast
"""
MONTHLY_AVERAGE_PRICE_SQL = f"""
WITH {_MONTHLY_PRICES_CTE_SQL}
SELECT month, commodity, avg(predicted_price) AS avg_price FROM forecast GROUP BY 1, 2
"""
_STANDIN_DEMAND_CTE_SQL = f"""{PIVOT_CTE_SQL},
standin AS (SELECT *, avg(demand) OVER (PARTITION BY commodity) AS predicted_demand FROM paired)"""
STANDIN_DEMAND_PREDICTIONS_SQL = f"WITH {_STANDIN_DEMAND_CTE_SQL} SELECT * FROM standin"
PRODUCTION_VS_DEMAND_SQL = f"""
WITH {_STANDIN_DEMAND_CTE_SQL}
SELECT year, commodity, sum(production) AS production, sum(demand) AS demand FROM standin GROUP BY 1, 2
"""
STACKED_PREDICTED_DEMAND_SQL = f"""
WITH {_STANDIN_DEMAND_CTE_SQL}
SELECT year, commodity, predicted_demand,
       sum(predicted_demand) OVER (PARTITION BY year ORDER BY commodity
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM standin
"""
ACTUAL_VS_PREDICTED_SQL = f"""
WITH {_STANDIN_DEMAND_CTE_SQL}
SELECT year, sum(production) AS production, sum(demand) AS demand, sum(predicted_demand) AS predicted_demand
FROM standin GROUP BY 1
"""
REGRESSION_METRICS_STANDIN_SQL = f"""
WITH {_STANDIN_DEMAND_CTE_SQL},
m AS (
  SELECT count(*) AS test_rows, avg((demand - predicted_demand) * (demand - predicted_demand)) AS mse,
         100 * avg(abs(demand - predicted_demand) / greatest(abs(demand), 2.22e-16)) AS mape,
         var_pop(demand) AS v
  FROM standin
)
SELECT test_rows, mse, sqrt(mse) AS rmse, mape, CASE WHEN v > 0 THEN 1 - mse / v END AS r2 FROM m
"""
PRODUCTION_SHARE_SQL = f"""
WITH {EXACT_TRENDS_CTE_SQL},
per AS (SELECT year, commodity, sum(avg_production) AS production FROM trends GROUP BY 1, 2)
SELECT year, commodity, production,
       CASE WHEN sum(production) OVER (PARTITION BY year) <> 0
            THEN production / sum(production) OVER (PARTITION BY year) END AS share
FROM per
"""
AVERAGE_PRODUCTION_TREND_SQL = f"""
WITH {EXACT_TRENDS_CTE_SQL}
SELECT commodity, year, avg(avg_production) AS avg_production FROM trends GROUP BY 1, 2
"""
BAND_FREQUENCY_SQL = f"""
WITH {EXACT_TRENDS_CTE_SQL}
SELECT commodity, avg(avg_production) AS avg_production, sum(high_count) AS high_count,
       sum(low_count) AS low_count
FROM trends GROUP BY 1
"""
CLASSIFICATION_METRICS_STANDIN_SQL = f"""
WITH {EXACT_TRENDS_CTE_SQL},
counts AS (SELECT commodity_group, band, count(*) AS n FROM banded GROUP BY 1, 2),
common AS (SELECT commodity_group, arg_min(band, (-n, band)) AS predicted FROM counts GROUP BY 1),
scored AS (SELECT b.band, c.predicted FROM banded b JOIN common c USING (commodity_group)),
classes AS (SELECT band AS c FROM scored UNION SELECT predicted FROM scored),
per AS (
  SELECT c, (SELECT count(*) FROM scored WHERE band = c) AS support,
         (SELECT count(*) FROM scored WHERE predicted = c) AS predicted,
         (SELECT count(*) FROM scored WHERE band = c AND predicted = c) AS tp
  FROM classes
)
SELECT (SELECT count(*) FROM scored) AS test_rows,
       (SELECT avg(CASE WHEN band = predicted THEN 1.0 ELSE 0.0 END) FROM scored) AS accuracy,
       sum(support * CASE WHEN support + predicted > 0 THEN 2.0 * tp / (support + predicted) ELSE 0 END)
         / (SELECT count(*) FROM scored) AS weighted_f1
FROM per
"""
CYCLICAL_MONTH_ENCODING_SQL = f"""
WITH {CLEAN_CTE_SQL},
m AS (
  SELECT DISTINCT period, CAST(nullif(list_position({_MONTHS}, period), 0) AS INTEGER) AS month FROM clean
  WHERE frequency = 'Monthly' AND nullif(list_position({_MONTHS}, period), 0) IS NOT NULL
)
SELECT period, month, round(sin(2 * pi() * month / 12), 2) + 0.0 AS sin_month,
       round(cos(2 * pi() * month / 12), 2) + 0.0 AS cos_month
FROM m
"""
ALPHABETICAL_CODES_SQL = f"""
WITH {CLEAN_CTE_SQL}
SELECT commodity, CAST(row_number() OVER (ORDER BY commodity) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT commodity FROM clean WHERE commodity IS NOT NULL)
"""
FREQUENCY_INDEX_SQL = f"""
WITH {CLEAN_CTE_SQL}
SELECT commodity, rows, CAST(row_number() OVER (ORDER BY rows DESC, commodity) - 1 AS DOUBLE) AS commodity_index
FROM (SELECT commodity, count(*) AS rows FROM clean WHERE commodity IS NOT NULL GROUP BY 1)
"""
