"""Parquet tables named by a base directory and a table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw statistics table as delivered (amount is text)."""
    return read_table(spark, base_dir, "observations")
