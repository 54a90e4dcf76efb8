"""The end-to-end job: clean once, run the three analyses, publish their tables together."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainsilo.operators.cleaning import clean_observations
from grainsilo.plans.analysis import production_trends_of
from grainsilo.plans.modeling import demand_model_run, price_model_run, production_level_run
from grainsilo.schema import DEFAULT_AS_OF, DEFAULT_SEED
from grainsilo.sources import observations, output_root
from grainsilo.sources.publication import publish_together, published_versions, remove_expired
from grainsilo.sources.sinks import write_version

TABLES = ["clean", "forecast", "demand", "trends"]
DAY = 24 * 3600


def publish_tables(
    raw: DataFrame, out: str, as_of: str = DEFAULT_AS_OF, seed: int = DEFAULT_SEED, price_rounds: int = 100, trees: int = 100
) -> int:
    """Compute ``clean``, ``forecast``, ``demand`` and ``trends`` from raw statistics and publish them under ``out`` as one version.

    Model scores go with them, as ``price_metrics``, ``demand_metrics`` and ``band_metrics``.  Every analysis reads the stored
    clean table, so cleaning runs once.  Returns the version's number.
    """
    spark, folders = raw.sparkSession, {}

    def write(name: str, table: DataFrame) -> None:
        folders[name] = write_version(table, f"{out}/{name}")

    write("clean", clean_observations(raw))
    clean = spark.read.parquet(folders["clean"])
    price = price_model_run(clean, as_of, seed, price_rounds)
    write("forecast", price.output)
    write("price_metrics", price.scores)
    demand = demand_model_run(clean, seed, trees)
    write("demand", demand.output)
    write("demand_metrics", demand.scores)
    write("trends", production_trends_of(clean))
    write("band_metrics", production_level_run(clean, seed, trees).scores)
    return publish_together(spark, out, folders)


def _row_counts(spark: SparkSession, out: str) -> DataFrame:
    """(version, table_name, row_count, is_current) of every version under ``out``."""
    versions = published_versions(spark, out)
    rows = [(v, name, facts["tables"][name]["row_count"], v == max(versions)) for v, facts in versions.items() for name in TABLES]
    return spark.createDataFrame(rows, "version int, table_name string, row_count long, is_current boolean")


def publish_all(
    spark: SparkSession,
    base_dir: str,
    as_of: str = DEFAULT_AS_OF,
    seed: int = DEFAULT_SEED,
    out_dir: str | None = None,
    price_rounds: int = 100,
    trees: int = 100,
) -> DataFrame:
    """Clean the statistics once and replace the published tables ``clean``, ``forecast``, ``demand`` and ``trends`` together.

    Returns (table_name, row_count) of the four tables.
    """
    out = out_dir or output_root(spark, base_dir)
    version = publish_tables(observations(spark, base_dir), out, as_of, seed, price_rounds, trees)
    return _row_counts(spark, out).where(F.col("version") == version).select("table_name", "row_count")


def publish_versions(
    spark: SparkSession,
    base_dir: str,
    cutoff: dt.datetime = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc),
    retention_days: float = 30,
    out_dir: str | None = None,
    price_rounds: int = 100,
    trees: int = 100,
) -> DataFrame:
    """Publish the tables of the statistics released before ``cutoff``, then those of all statistics, as two versions.

    Returns the tables of every version that can still be read, and whether it is the current one.  By default the versions have
    a folder of their own; in ``out_dir`` they follow those already there.  A version that was replaced ``retention_days`` ago is removed.
    """
    out = out_dir or f"{output_root(spark, base_dir)}/published-{uuid.uuid4().hex[:8]}"
    raw = observations(spark, base_dir)
    for part in (raw.where(F.col("released_at") < F.lit(cutoff)), raw):
        publish_tables(part, out, price_rounds=price_rounds, trees=trees)
        remove_expired(spark, out, retention_days * DAY)
    return _row_counts(spark, out)
