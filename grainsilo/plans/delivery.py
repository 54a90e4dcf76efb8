"""Jobs over delivered files: batch ingest with quarantine, and per-file line reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainsilo.operators.ranking import dominance_counts
from grainsilo.plans.cleaning import clean_table
from grainsilo.schema import STATISTIC_KEY
from grainsilo.sources import cut_lineage, output_root, read_table, replace_table
from grainsilo.sources.delivered import bad_lines, classify_lines, parsed_rows


def ingest_delivered_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse delivered lines into typed statistic rows (table ``ingested_rows``); lines that do
    not parse go to ``quarantined_lines`` with file name, line number, text and reason."""
    out = out_dir or output_root(spark, base_dir)
    # Both outputs come from one parse; keep it (spilling to disk as needed) for the two writes.
    classified = classify_lines(read_table(spark, base_dir, "source_lines")).persist()
    try:
        replace_table(bad_lines(classified), f"{out}/quarantined_lines")
        return replace_table(parsed_rows(classified), f"{out}/ingested_rows")
    finally:
        classified.unpersist()


def malformed_lines_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered file: all lines, header, good and bad lines, and the longest line length."""
    classified = classify_lines(read_table(spark, base_dir, "source_lines"))
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("kind") == "header", 1)).alias("header_lines"),
        F.count(F.when(F.col("kind") == "good", 1)).alias("good_lines"),
        F.count(F.when(F.col("kind") == "bad", 1)).alias("bad_lines"),
        F.max(F.length("line")).cast("int").alias("longest_line"),
    )


def delivered_files(lines: DataFrame) -> DataFrame:
    """One row per delivered file: file_name, delivered_at and its line count (header included)."""
    return lines.groupBy("file_name").agg(F.max("delivered_at").alias("delivered_at"), F.count(F.lit(1)).alias("lines"))


def late_file_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files that arrived after a file whose name sorts later, with how many such files overtook them."""
    files = cut_lineage(delivered_files(read_table(spark, base_dir, "source_lines")))
    overtaken = dominance_counts(files, "file_name", "file_name", "delivered_at")
    return (
        files.join(overtaken, "file_name")
        .where(F.col("count") > 0)
        .select("file_name", "delivered_at", "lines", F.col("count").alias("overtaken_by"))
    )


def delivery_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered file: how many of its statistics the published table holds with the same amount,
    with other amounts only, or not at all.

    Any release of a statistic counts.  Lines and published rows are reduced to distinct amounts before they meet,
    so repeated lines and revised statistics do not multiply.
    """
    delivered = parsed_rows(classify_lines(read_table(spark, base_dir, "source_lines")))
    lines = delivered.groupBy("file_name", *STATISTIC_KEY, "amount").agg(F.count(F.lit(1)).alias("_n"))
    # With their release times, the many releases of one statistic are not all compared in one task.
    published = clean_table(spark, base_dir, [*STATISTIC_KEY, "amount", "released_at"])
    amounts = published.select(*STATISTIC_KEY, "amount").distinct()
    equal = [lines[c] == amounts[c] for c in STATISTIC_KEY] + [lines["amount"].eqNullSafe(amounts["amount"])]
    found = lines.join(amounts.withColumn("_same", F.lit(True)), equal, "left").select(
        *[lines[c] for c in ["file_name", *STATISTIC_KEY]], "_n", "_same"
    )
    known = amounts.select(*STATISTIC_KEY).distinct().withColumn("_known", F.lit(True))
    matched = found.join(known, STATISTIC_KEY, "left")

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("_n"))), F.lit(0))

    return matched.groupBy("file_name").agg(
        F.sum("_n").alias("lines"),
        total(F.col("_same").isNotNull()).alias("same"),
        total(F.col("_same").isNull() & F.col("_known").isNotNull()).alias("changed"),
        total(F.col("_known").isNull()).alias("missing"),
    )
