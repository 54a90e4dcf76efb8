"""Tables behind the price, demand and production charts.

Each takes an output-shaped table (forecast, demand or trends) so it runs on the
published tables as well as on the baseline stand-ins.  Windows are always
partitioned by commodity or year, never global.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def price_trend_summary(forecast: DataFrame) -> DataFrame:
    """Per commodity: mean, lowest and peak predicted price."""
    return forecast.groupBy("commodity").agg(
        F.avg("predicted_price").alias("avg_price"),
        F.min("predicted_price").alias("min_price"),
        F.max("predicted_price").alias("max_price"),
    )


def price_seasonality(forecast: DataFrame) -> DataFrame:
    """Per row: price, its deviation from the commodity's mean price and the commodity's spread."""
    by_commodity = Window.partitionBy("commodity")
    price = F.col("predicted_price")
    return forecast.select(
        "commodity",
        "month",
        "predicted_price",
        (price - F.avg(price).over(by_commodity)).alias("deviation"),
        (F.max(price).over(by_commodity) - F.min(price).over(by_commodity)).alias("spread"),
    )


def monthly_average_price(forecast: DataFrame) -> DataFrame:
    """Mean predicted price per month and commodity (all years)."""
    return forecast.groupBy("month", "commodity").agg(F.avg("predicted_price").alias("avg_price"))


def production_vs_demand(demand: DataFrame) -> DataFrame:
    """Production and demand per year and commodity."""
    return demand.groupBy("year", "commodity").agg(
        F.sum("production").alias("production"), F.sum("demand").alias("demand")
    )


def stacked_predicted_demand(demand: DataFrame) -> DataFrame:
    """Predicted demand with the running total across commodities within each year."""
    running = (
        Window.partitionBy("year")
        .orderBy("commodity")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return demand.select(
        "year", "commodity", "predicted_demand", F.sum("predicted_demand").over(running).alias("running_total")
    )


def actual_vs_predicted(demand: DataFrame) -> DataFrame:
    """Yearly totals of production, demand and predicted demand."""
    return demand.groupBy("year").agg(
        F.sum("production").alias("production"),
        F.sum("demand").alias("demand"),
        F.sum("predicted_demand").alias("predicted_demand"),
    )


def production_share(trends: DataFrame) -> DataFrame:
    """Each commodity's share of the year's production (null when the year's total is 0)."""
    per = trends.groupBy("year", "commodity").agg(F.sum("avg_production").alias("production"))
    year_total = F.sum("production").over(Window.partitionBy("year"))
    return per.select(
        "year",
        "commodity",
        "production",
        F.when(year_total != 0, F.col("production") / year_total).alias("share"),
    )


def average_production_trend(trends: DataFrame) -> DataFrame:
    """Mean production per commodity and year, each region counting once."""
    return trends.groupBy("commodity", "year").agg(F.avg("avg_production").alias("avg_production"))


def band_frequency(trends: DataFrame) -> DataFrame:
    """Per commodity: mean production and total High and Low counts."""
    return trends.groupBy("commodity").agg(
        F.avg("avg_production").alias("avg_production"),
        F.sum("high_count").alias("high_count"),
        F.sum("low_count").alias("low_count"),
    )
