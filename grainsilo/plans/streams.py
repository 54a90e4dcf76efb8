"""Streaming jobs over the statistics folder, run to the end of the available input.

Outputs and stream progress go under the session's output root; rerunning a
job resumes from its checkpoint, so the tables only change when new input has
arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grainsilo.sources import output_root
from grainsilo.sources.tables import table_path
from grainsilo.streaming import jobs

# Part of every checkpoint path: a change to a query's state or to the tables it feeds takes a new folder.
STATE_LAYOUT = "v4"


def _checkpoint(spark: SparkSession, base_dir: str, name: str) -> str:
    """Stream progress lives beside the tables it feeds, so the two are kept or dropped together."""
    return f"{output_root(spark, base_dir)}/_stream_checkpoints/{name}-{STATE_LAYOUT}"


def stream_latest_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest released value and version count per statistic, kept current from a stream."""
    out = output_root(spark, base_dir)
    return jobs.stream_latest_statistics(
        spark,
        table_path(base_dir, "observations"),
        f"{out}/stream_latest_statistics",
        _checkpoint(spark, base_dir, "latest_statistics"),
    )


def release_volume_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming count of released rows per UTC release month and commodity id."""
    out = output_root(spark, base_dir)
    return jobs.stream_release_volume(
        spark,
        table_path(base_dir, "observations"),
        f"{out}/release_volume_by_month",
        _checkpoint(spark, base_dir, "release_volume"),
    )


def stream_production_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production trends kept current while statistics stream in."""
    out = output_root(spark, base_dir)
    return jobs.stream_production_trends(
        spark,
        table_path(base_dir, "observations"),
        f"{out}/stream_production_rows",
        f"{out}/stream_trends",
        _checkpoint(spark, base_dir, "production_trends"),
    )


def stream_ingest_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered lines parsed as they arrive, bad lines quarantined."""
    out = output_root(spark, base_dir)
    return jobs.stream_ingest_files(
        spark,
        table_path(base_dir, "source_lines"),
        f"{out}/stream_ingested_rows",
        f"{out}/stream_quarantined_lines",
        _checkpoint(spark, base_dir, "ingest_files"),
    )
