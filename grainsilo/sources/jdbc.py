"""Database tables through Spark's JDBC source.

Reads can be split across tasks on a numeric column; writes replace the table.
Credentials and drivers come from the caller's options and classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    options: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a table; with ``partition_column`` and bounds the read runs as ``num_partitions`` tasks.

    Filters and column selections on the result are pushed into the database query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or 8)
        )
    return reader.load()


def jdbc_overwrite(
    df: DataFrame, url: str, table: str, options: dict[str, str] | None = None, batch_size: int = 10_000
) -> None:
    """Replace a database table with ``df`` (written in parallel batches by the tasks)."""
    writer = df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", batch_size).option("truncate", "true")
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
