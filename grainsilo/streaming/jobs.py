"""Streaming jobs over statistics and delivered lines.

Each job reads a directory (or file) of Parquet with a declared schema, keeps
its progress and state in a checkpoint folder, and writes through an
idempotent ``foreachBatch`` sink, so a stop and restart neither loses nor
double-counts rows.  ``run_stream`` drives a query to the end of the available
input (``availableNow``) and waits for it; the same query definitions run
continuously with another trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grainsilo.functions.calendar import month_start_utc
from grainsilo.functions.ordering import latest_first
from grainsilo.operators.cleaning import cast_amount_and_year, drop_rows_with_nulls, trim_strings
from grainsilo.operators.selection import production_series
from grainsilo.schema import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA, STATISTIC_KEY
from grainsilo.sources.delivered import bad_lines, classify_lines, parsed_rows
from grainsilo.sources.sinks import published_table
from grainsilo.streaming.tables import add_changes, is_folder, merge_changes, path_exists, read_keyed_table, write_batch_partition
from grainsilo.streaming.trends import TrendsTable

# State lies on the workers' disks and only its changes are written to the checkpoint; by default it would have to fit in their heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A stream that never stops merges its changes after so many batches.
MERGE_EVERY = 50

SOURCE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of a folder; ``path`` may also name one file, in which
    case its folder is watched for files of that name."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if not is_folder(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_stream(df: DataFrame, sink, checkpoint: str, output_mode: str = "append") -> None:
    """Run ``df`` through ``foreachBatch(sink)`` until the available input is consumed."""
    conf = df.sparkSession.conf
    before = {name: conf.get(name, None) for name in STATE_SETTINGS}
    try:
        for name, value in STATE_SETTINGS.items():
            conf.set(name, value)
        # A query keeps the settings it was started with.
        query = (
            df.writeStream.outputMode(output_mode)
            .foreachBatch(sink)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run_keyed(df: DataFrame, path: str, key: list[str], checkpoint: str, buckets: int = 64) -> DataFrame:
    """Run a stream of changed rows into the keyed table at ``path`` and return the table.

    Batches append their rows; they are merged into the table every ``MERGE_EVERY`` batches and at the end.
    """
    spark, schema = df.sparkSession, df.schema

    def sink(batch: DataFrame, batch_id: int) -> None:
        add_changes(batch, path, batch_id)
        if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
            merge_changes(spark, path, key, schema, buckets)

    run_stream(df, sink, checkpoint, "update")
    merge_changes(spark, path, key, schema, buckets)
    return read_keyed_table(spark, path, key, schema)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty one of ``schema`` when no batch has written it yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def clean_stream(raw: DataFrame) -> DataFrame:
    """Per-row cleaning of streamed statistics; a row equal (after trimming) to one already
    seen is dropped by streaming de-duplication on a digest of the whole trimmed row."""
    trimmed = drop_rows_with_nulls(trim_strings(raw.select(*OBSERVATION_COLUMNS)))
    exact = [F.unix_micros(c).alias(c) if c == "released_at" else F.col(c) for c in OBSERVATION_COLUMNS]
    digest = F.sha2(F.to_json(F.struct(*exact)), 256)
    unique = trimmed.withColumn("_row", digest).dropDuplicates(["_row"]).drop("_row")
    return cast_amount_and_year(unique)


# ---------------------------------------------------------------- latest statistics


def latest_statistics_stream(raw: DataFrame) -> DataFrame:
    """Running aggregate per statistic: latest row and number of distinct clean rows."""
    return (
        clean_stream(raw)
        .groupBy(*STATISTIC_KEY)
        .agg(F.max(latest_first()).alias("_l"), F.count(F.lit(1)).alias("versions"))
        .select(
            *STATISTIC_KEY,
            F.col("_l.amount").alias("amount"),
            F.col("_l.released_at").alias("released_at"),
            "versions",
        )
    )


def stream_latest_statistics(
    spark: SparkSession, source: str, out_path: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Keep the latest released value per statistic while statistics stream in.

    Each micro-batch emits the keys it changed with their full running values; they become changes of
    the table at ``out_path``.
    """
    updates = latest_statistics_stream(read_stream(spark, source, OBSERVATION_SCHEMA, max_files))
    return run_keyed(updates, out_path, STATISTIC_KEY, checkpoint)


# ---------------------------------------------------------------- release volume


def stream_release_volume(
    spark: SparkSession, source: str, out_path: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Count raw rows per UTC release month and commodity id as they stream in (late rows included)."""
    raw = read_stream(spark, source, OBSERVATION_SCHEMA, max_files)
    counts = raw.groupBy(month_start_utc("released_at").alias("release_month"), "commodity_id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return run_keyed(counts, out_path, ["release_month", "commodity_id"], checkpoint, buckets=16)


# ---------------------------------------------------------------- production trends


def stream_production_trends(
    spark: SparkSession,
    source: str,
    rows_path: str,
    trends_path: str,
    checkpoint: str,
    rel_err: float = 0.01,
    max_files: int | None = None,
) -> DataFrame:
    """Keep the trends table at ``trends_path`` current while statistics stream in.

    What later batches need of the rows seen so far is kept under ``rows_path`` (see ``streaming.trends``).
    """
    rows = production_series(clean_stream(read_stream(spark, source, OBSERVATION_SCHEMA, max_files)))
    table = TrendsTable(spark, rows_path, trends_path, rel_err)
    run_stream(rows, table.add, checkpoint, "append")
    trends = published_table(spark, trends_path)
    return table.publish(-1, -1) if trends is None else trends


# ---------------------------------------------------------------- delivered files


def stream_ingest_files(
    spark: SparkSession,
    source: str,
    rows_path: str,
    quarantine_path: str,
    checkpoint: str,
    max_files: int | None = None,
) -> DataFrame:
    """Parse delivered lines as files arrive; good lines are appended to ``rows_path`` and bad
    lines to ``quarantine_path``, each batch under its own replaceable partition."""
    lines = read_stream(spark, source, SOURCE_LINE_SCHEMA, max_files)

    def sink(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch).persist()
        try:
            write_batch_partition(parsed_rows(classified, ["delivered_at"]), rows_path, batch_id)
            write_batch_partition(bad_lines(classified, ["delivered_at"]), quarantine_path, batch_id)
        finally:
            classified.unpersist()

    run_stream(lines, sink, checkpoint, "append")
    return read_or_empty(spark, rows_path, parsed_rows(classify_lines(lines), ["delivered_at"]).schema)
