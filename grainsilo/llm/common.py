"""Helpers the text operators share: whole texts in Arrow batches, stored intermediates, named columns."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from grainsilo.sources.sinks import checkpoint_root, located


# While rows are written: Spark removes the shuffle files of a query once the query has ended, and passes long texts to
# Python in small batches, whose memory neither side gives back.
_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", "spark.sql.execution.arrow.maxRecordsPerBatch": "2000"}


def _write(df: DataFrame) -> str:
    spark = df.sparkSession
    path, before = f"{checkpoint_root(spark)}/text-{uuid.uuid4().hex}", {name: spark.conf.get(name) for name in _SETTINGS}
    try:
        for name, value in _SETTINGS.items():
            spark.conf.set(name, value)
        df.write.option("compression", "zstd").parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return path


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet into the shared checkpoint folder and return a DataFrame that reads it.

    Costly rows (tokenised texts, fingerprints) are then computed once and survive the
    loss of an executor.  The folder is new for each call and is removed when the session's
    JVM ends.
    """
    spark, path = df.sparkSession, _write(df)
    fs, folder = located(spark, path)
    fs.deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def stored(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``store`` for large rows that are needed for one step only: the folder is removed when the ``with`` block ends."""
    spark, path = df.sparkSession, _write(df)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        fs, folder = located(spark, path)
        fs.delete(folder, True)


def map_batches(
    df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str, rows: int = 1000
) -> DataFrame:
    """Apply ``function`` to Arrow slices of at most ``rows`` rows, so that long texts stay within memory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                pa.default_memory_pool().release_unused()
                made = function(batch.slice(start, rows))
                if made is not None and made.num_rows:
                    yield made

    return df.mapInArrow(run, schema)


def texts(column: pa.Array) -> list[str]:
    """The column as Python strings; a null text is empty.  Memory of earlier batches goes back to the system."""
    pa.default_memory_pool().release_unused()
    return [t or "" for t in column.to_pylist()]


def shuffle_partitions(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
