"""Where jobs write, and how they replace tables safely.

Published tables go under one output root.  It is taken from the session
setting ``grainsilo.output.dir`` when set, else from a ``grainsilo-tables``
folder beside the session's checkpoint directory (``spark.checkpoint.dir``), the
shared folder a cluster names for durable intermediate data.  Only when no
checkpoint directory is configured (a bare local session) does the library pick
one under the session's warehouse directory.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_SETTING = "grainsilo.output.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, a folder under the warehouse directory is used
    and registered as the context's checkpoint directory.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        value = f"{warehouse.rstrip('/')}/grainsilo-checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def output_root(spark: SparkSession, base_dir: str | None = None) -> str:
    """Root folder for published tables of jobs reading ``base_dir``.

    Jobs over different inputs get different sub-folders (a short digest of the
    input path), so two inputs never overwrite each other's tables.
    """
    root = spark.conf.get(OUTPUT_DIR_SETTING, None)
    if not root:
        root = f"{checkpoint_root(spark)}/grainsilo-tables"
    root = root.rstrip("/")
    if base_dir is None:
        return root
    digest = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{root}/{digest}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return a DataFrame reading it.

    A reliable checkpoint survives executor loss, and the result no longer reads
    the tables it came from, so it may replace one of them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def keep(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the checkpoint folder and return a DataFrame reading it.

    Unlike after ``cut_lineage`` Spark knows the size of the result, so a small one can be broadcast.
    """
    path = f"{checkpoint_root(df.sparkSession)}/kept-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def located(spark: SparkSession, path: str):
    """The file system of ``path`` and the path as it names it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def write_version(df: DataFrame, path: str) -> str:
    """Write ``df`` as the newest version of the table at ``path`` and return the version's folder.

    Every version has its own folder and earlier ones stay: results that read them remain valid, and after a
    crash the last complete version is still the current one.  ``remove_replaced`` removes old ones.
    """
    version = f"{path}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    _written.add(version)
    df.write.parquet(version)
    return version


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the newest version of the table at ``path`` and return that version."""
    return df.sparkSession.read.parquet(write_version(df, path))


# Versions that this process wrote: all that it may remove.
_written: set[str] = set()


def remove_written(spark: SparkSession, path: str) -> bool:
    """Remove a version's folder or file if this process wrote it; says whether it did."""
    if path not in _written:
        return False
    fs, place = located(spark, path)
    fs.delete(place, True)
    _written.discard(path)
    return True


def remove_replaced(spark: SparkSession, path: str, seconds: float) -> list[str]:
    """Remove versions of the table at ``path`` that this process wrote and that a newer one replaced ``seconds`` ago.

    Returns the versions removed.  Those of other runs are left to whoever looks after the folder.
    """
    own = sorted(v for v in _written if v.rpartition("/")[0] == path)
    written_at = [int(v.rpartition("/v")[2].split("-")[0]) for v in own]
    old = [v for v, replaced in zip(own, written_at[1:]) if time.time_ns() - replaced >= seconds * 1e9]
    return [v for v in old if remove_written(spark, v)]


def published_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of the table at ``path``; None when it has none."""
    fs, folder = located(spark, path)
    if not fs.exists(folder):
        return None
    done = fs.globStatus(located(spark, f"{path}/v*/_SUCCESS")[1])
    versions = sorted(f.getPath().getParent().toString() for f in done)
    return spark.read.parquet(versions[-1]) if versions else None
