"""Delivered comma-separated files, one row per physical line, parsed under a declared schema.

Line 1 of every file is its header.  Every other line is one CSV record: fields
are split at commas; a field wrapped in double quotes keeps its commas, and a
doubled quote inside it is one quote.  A line is good when it has exactly the
18 declared fields, its quoting is well formed, and its id and year fields are
whole numbers that fit their types.  Parsing uses only built-in column
functions, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grainsilo.functions.text import parse_decimal, parse_whole
from grainsilo.schema import DELIVERED_SCHEMA

FIELD_COUNT = len(DELIVERED_SCHEMA.fields)
LINE_COLUMNS = ["file_name", "line_no", "line"]

# All 18 fields as text, and the line itself where it has another number of fields.
_TEXT_SCHEMA = ", ".join(f"`{f.name}` STRING" for f in DELIVERED_SCHEMA.fields) + ", `_malformed` STRING"
_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_malformed"}


def _typed(raw: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.IntegerType):
        return parse_whole(raw, "int")
    if isinstance(data_type, T.LongType):
        return parse_whole(raw, "bigint")
    if isinstance(data_type, T.DoubleType):
        return parse_decimal(raw)
    # An empty field is read as null; as text it is the empty string.
    return F.coalesce(raw, F.lit(""))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind`` ('header', 'good' or 'bad'), ``reason`` for bad lines and the typed fields.

    The CSV reader splits each line, takes quotes away and reports lines that do not have 18 fields; it
    takes fields of any length.
    """
    line = F.col("line")
    staged = lines.withColumn("_fields", F.when(F.col("line_no") != 1, F.from_csv(line, _TEXT_SCHEMA, _CSV_OPTIONS)))
    typed = [_typed(F.col("_fields").getField(f.name), f.dataType).alias(f.name) for f in DELIVERED_SCHEMA.fields]
    staged = staged.select("*", *typed)
    numbers_ok = F.lit(True)
    for f in DELIVERED_SCHEMA.fields:
        if isinstance(f.dataType, (T.IntegerType, T.LongType)):
            numbers_ok = numbers_ok & F.col(f.name).isNotNull()
    reason = (
        F.when(F.col("line_no") == 1, F.lit(None))
        .when(F.trim(line) == "", F.lit("blank line"))
        .when(F.col("_fields._malformed").isNotNull(), F.lit(f"not {FIELD_COUNT} fields"))
        .when(~numbers_ok, F.lit("id or year is not a whole number"))
    )
    kind = F.when(F.col("line_no") == 1, F.lit("header")).when(reason.isNull(), F.lit("good")).otherwise(F.lit("bad"))
    return staged.withColumn("reason", reason).withColumn("kind", kind).drop("_fields")


def parsed_rows(classified: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Good lines as typed statistic rows: file_name, line_no, the 18 fields (plus ``extra``)."""
    cols = ["file_name", "line_no", *[f.name for f in DELIVERED_SCHEMA.fields], *(extra or [])]
    return classified.where(F.col("kind") == "good").select(*cols)


def bad_lines(classified: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Lines that did not parse: file_name, line_no, line, reason (plus ``extra``)."""
    return classified.where(F.col("kind") == "bad").select("file_name", "line_no", "line", "reason", *(extra or []))


# Quotes are doubled inside quoted texts, as the delivering side writes them; times carry microseconds and their offset.
CSV_OPTIONS = {"escape": '"', "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def csv_scan(spark: SparkSession, path: str, schema: T.StructType, **options) -> DataFrame:
    """Read headed CSV files under a declared ``schema``; no pass is spent on inferring types.

    Quoted texts may hold line breaks, so a file is read by one task: deliver many files, not one large one.  An
    unquoted empty field is null, a quoted one an empty text.  In files whose lines end in CR LF, so do the lines
    inside a text, and Spark reads these as LF.
    """
    # With the default null text, which is empty, quoted empty texts would turn null too.
    chosen = {"header": True, "multiLine": True, "nullValue": "\0", **CSV_OPTIONS, **options}
    return spark.read.schema(schema).options(**chosen).csv(path)
