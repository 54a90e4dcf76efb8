"""Idempotent table writes for ``foreachBatch`` sinks.

A micro-batch can run twice (a stop after the write but before the commit), so
every write here gives the same table when repeated:

* A keyed table takes ``add_changes``: a batch only appends the new rows of its keys.  ``merge_changes``
  later puts the newest row of every changed key into the table, so a run of many batches rewrites a
  bucket of keys once.  ``read_keyed_table`` shows changes that are not merged yet as well.
* ``upsert_by_key`` replaces the rows of given keys.  The table is partitioned by a hash bucket of
  the key; only touched buckets are rewritten, with dynamic partition overwrite.
* ``write_batch_partition`` stores a batch's rows under ``batch_id=<id>``,
  replacing that partition only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grainsilo.sources.sinks import cut_lineage, keep, located

BUCKET_COLUMN = "_bucket"


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = located(spark, path)
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = located(spark, path)
    return bool(fs.exists(hadoop_path)) and bool(fs.getFileStatus(hadoop_path).isDirectory())


def key_bucket(key: list[str], buckets: int):
    return F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(buckets)).cast("int")


def upsert_by_key(batch: DataFrame, path: str, key: list[str], buckets: int = 64) -> None:
    """Insert new keys and replace existing keys of ``batch`` in the table at ``path``."""
    spark = batch.sparkSession
    rows = batch.withColumn(BUCKET_COLUMN, key_bucket(key, buckets))
    if path_exists(spark, path):
        # The touched bucket numbers are at most ``buckets`` small ints.
        touched = [r[0] for r in rows.select(BUCKET_COLUMN).distinct().collect()]
        if not touched:
            return
        existing = spark.read.parquet(path).where(F.col(BUCKET_COLUMN).isin(touched))
        kept = existing.join(rows.select(*key), key, "left_anti")
        rows = cut_lineage(kept.unionByName(rows))
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET_COLUMN)
        .parquet(path)
    )


def add_changes(batch: DataFrame, path: str, batch_id: int) -> None:
    """Append the rows of a batch, one per key, to the changes of the keyed table at ``path``."""
    write_batch_partition(batch, f"{path}/changes", batch_id)


def _merged_batch(spark: SparkSession, path: str) -> int:
    """The last batch whose changes are in the table; -1 for none."""
    fs, marks = located(spark, f"{path}/merged/*")
    return max((int(f.getPath().getName()) for f in fs.globStatus(marks) or []), default=-1)


def waiting_changes(spark: SparkSession, path: str, key: list[str], schema: T.StructType) -> DataFrame:
    """The newest row of every key that changed since the last merge, with its ``batch_id``."""
    if not path_exists(spark, f"{path}/changes"):
        return spark.createDataFrame([], T.StructType([*schema, T.StructField("batch_id", T.LongType())]))
    rows = spark.read.schema(T.StructType([*schema, T.StructField("batch_id", T.LongType())])).parquet(f"{path}/changes")
    values = [c for c in (*schema.names, "batch_id") if c not in key]
    # Batch ids are folders: those merged before are not read.
    newest = rows.where(F.col("batch_id") > _merged_batch(spark, path)).groupBy(*key).agg(F.max_by(F.struct(*values), "batch_id").alias("_r"))
    return newest.select(*[F.col(c) if c in key else F.col("_r")[c].alias(c) for c in (*schema.names, "batch_id")])


def merge_changes(spark: SparkSession, path: str, key: list[str], schema: T.StructType, buckets: int = 64) -> None:
    """Put all waiting changes into the table.  Repeating a merge that was cut short gives the same table."""
    waiting = keep(waiting_changes(spark, path, key, schema))
    last = waiting.agg(F.max("batch_id")).first()[0]
    if last is None:
        return
    upsert_by_key(waiting.drop("batch_id"), f"{path}/table", key, buckets)
    fs, mark = located(spark, f"{path}/merged/{last:020d}")
    fs.create(mark, True).close()


def read_keyed_table(spark: SparkSession, path: str, key: list[str], schema: T.StructType) -> DataFrame:
    """One row per key: the table with its waiting changes."""
    waiting = waiting_changes(spark, path, key, schema).drop("batch_id")
    if not path_exists(spark, f"{path}/table"):
        return waiting
    table = spark.read.parquet(f"{path}/table").select(*schema.names)
    if _merged_batch(spark, path) >= _last_batch(spark, path):
        return table
    return table.join(waiting.select(*key), key, "left_anti").unionByName(waiting)


def _last_batch(spark: SparkSession, path: str) -> int:
    fs, folders = located(spark, f"{path}/changes/batch_id=*")
    return max((int(f.getPath().getName().split("=")[1]) for f in fs.globStatus(folders) or []), default=-1)


def write_batch_partition(batch: DataFrame, path: str, batch_id: int) -> None:
    """Store a micro-batch's rows under ``batch_id=<id>``, replacing only that partition."""
    (
        batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )
