"""Readers and writers: Parquet tables, CSV, delivered lines, JDBC and published tables."""

from grainsilo.sources.tables import read_table, observations
from grainsilo.sources.sinks import (
    checkpoint_root,
    cut_lineage,
    keep,
    output_root,
    published_table,
    replace_table,
)

__all__ = [
    "checkpoint_root",
    "cut_lineage",
    "keep",
    "observations",
    "output_root",
    "published_table",
    "read_table",
    "replace_table",
]
