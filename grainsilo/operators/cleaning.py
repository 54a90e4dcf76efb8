"""Cleaning: trim, de-duplicate, drop incomplete rows, type the amount.

Order matters and follows the published statistics' pipeline: trimming comes
before de-duplication, so rows that differ only in outer spaces merge; the cast
comes last, so texts that both become null can leave equal rows behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grainsilo.functions.text import is_decimal_number, parse_decimal, strip_white, trim_spaces
from grainsilo.schema import PRODUCTION_KEY_COLUMNS
from grainsilo.sources.sinks import keep


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip leading and trailing spaces (U+0020) from every string column, in one projection."""
    return df.select(
        [
            trim_spaces(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


# Rows that one task compares: with more of them there are more tasks, not larger ones.
ROWS_PER_TASK = 250_000


def equal_rows_together(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``df`` with equal rows in one partition, and so many partitions that each fits in a task's memory.

    ``rows`` is the number of rows or more, if known; otherwise they are counted, which reads no column of a stored table.
    """
    wanted = -(-(df.count() if rows is None else rows) // ROWS_PER_TASK)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(wanted, *df.columns) if wanted > usual else df.repartition(*df.columns)


def drop_duplicate_rows(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Keep one copy of each set of fully equal rows (null equals null); ``rows`` is their number or more, if known.

    Rows move to their partition before they are compared.  Few of them are copies, so comparing them in each task of the scan as well
    would hold nearly all rows that the task reads in memory, and spill them.
    """
    return equal_rows_together(df, rows).dropDuplicates()


def drop_rows_with_nulls(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any column (or any of ``subset``); empty strings stay.

    Each column has a condition of its own.  Of one condition on all columns, as ``dropna`` has it, the optimizer keeps a variant for
    every set of renamed columns: half a million for the statistics, which fill the driver's memory.
    """
    kinds = {f.name: f.dataType for f in df.schema.fields}
    for c in subset or df.columns:
        filled = F.col(c).isNotNull()
        df = df.where(filled & ~F.isnan(c) if isinstance(kinds[c], (T.DoubleType, T.FloatType)) else filled)
    return df


def drop_nulls_in_key_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows missing any of the columns a production summary needs."""
    return drop_rows_with_nulls(df, list(columns or PRODUCTION_KEY_COLUMNS))


def cast_amount_and_year(df: DataFrame, amount: str = "amount", year: str = "year") -> DataFrame:
    """Type ``amount`` as double and ``year`` as int; malformed text becomes null, never an error."""
    return df.select(
        [
            parse_decimal(F.col(c)).alias(c)
            if c == amount
            else (F.col(c).try_cast("int").alias(c) if c == year else F.col(c))
            for c in df.columns
        ]
    )


def clean_observations(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Trim text, remove repeated rows, drop incomplete rows, then type the amount.

    For a job that reads only ``columns``, the others are left out before rows move to be compared, so that less moves.  Rows that
    agree in ``columns`` are then repeats.  A row incomplete in any column is dropped all the same.
    """
    trimmed = trim_strings(raw)
    if columns:
        distinct = drop_duplicate_rows(drop_rows_with_nulls(trimmed).select(*columns), raw.count())
    else:
        distinct = drop_rows_with_nulls(drop_duplicate_rows(trimmed))
    return cast_amount_and_year(distinct)


def unparsable_amounts(raw: DataFrame, amount: str = "amount") -> DataFrame:
    """Rows whose amount is missing or not a decimal number, with a ``reason`` column."""
    return raw.where(F.col(amount).isNull() | ~is_decimal_number(amount)).withColumn(
        "reason", F.when(F.col(amount).isNull(), F.lit("missing")).otherwise(F.lit("not a number"))
    )


def amount_text_profile(raw: DataFrame, amount: str = "amount") -> DataFrame:
    """Distinct non-numeric amount texts (white space stripped, null and empty included) and counts."""
    return (
        raw.where(F.col(amount).isNull() | ~is_decimal_number(amount))
        .groupBy(strip_white(amount).alias("amount_text"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def with_canonical_texts(raw: DataFrame, texts: dict[str, DataFrame], unlisted: list[tuple[str, str]]) -> DataFrame:
    """Raw rows whose texts come from their ids.

    ``texts`` gives for an id column the table of its canonical texts, one row an id; a row whose id is not listed keeps its own.
    Each (id column, text column) in ``unlisted`` has no such table: the text, without outer spaces, that most rows of an id have is
    taken, of equally frequent ones the first by code point.
    """
    columns, listed = raw.columns, dict(texts)
    for id_col, text_col in unlisted:
        counts = raw.where(F.col(text_col).isNotNull()).groupBy(id_col, trim_spaces(text_col).alias(text_col)).agg((-F.count("*")).alias("_n"))
        # Stored, so that Spark knows how small it is and does not gather all rows of an id in one task for the join.
        listed[id_col] = keep(counts.groupBy(id_col).agg(F.min_by(text_col, F.struct("_n", text_col)).alias(text_col)))
    for id_col, table in listed.items():
        canonical = table.select(F.col(id_col), F.struct(*[c for c in table.columns if c != id_col]).alias("_texts"))
        raw = raw.join(canonical, id_col, "left")
        for c in table.columns:
            if c != id_col:
                raw = raw.withColumn(c, F.when(F.col("_texts").isNotNull(), F.col("_texts")[c]).otherwise(F.col(c)))
        raw = raw.drop("_texts")
    return raw.select(columns)
