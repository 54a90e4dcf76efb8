"""Cleaning and raw-data quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainsilo.operators import cleaning, quality
from grainsilo.operators.selection import first_rows
from grainsilo.sources import observations, output_root, read_table, replace_table


def clean_table(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The clean statistics (lazy): trimmed, de-duplicated, complete, amount typed; only the distinct rows of ``columns``, if given."""
    return cleaning.clean_observations(observations(spark, base_dir), columns)


def trim_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw statistics with outer spaces removed from every text column."""
    return cleaning.trim_strings(observations(spark, base_dir))


def drop_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw statistics with each set of fully equal rows kept once."""
    return cleaning.drop_duplicate_rows(observations(spark, base_dir))


def drop_rows_with_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw statistics without rows that have a null anywhere."""
    return cleaning.drop_rows_with_nulls(observations(spark, base_dir))


def drop_nulls_in_key_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw statistics without rows missing a column the production summary needs."""
    return cleaning.drop_nulls_in_key_columns(observations(spark, base_dir))


def cast_amount_and_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw statistics with amount typed as double (bad text -> null) and year as int."""
    return cleaning.cast_amount_and_year(observations(spark, base_dir))


def quarantine_unparsable_amounts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write raw rows whose amount is missing or not a number, with the reason, to the
    ``quarantined_amounts`` table and return it."""
    out = out_dir or output_root(spark, base_dir)
    rows = cleaning.unparsable_amounts(observations(spark, base_dir))
    return replace_table(rows, f"{out}/quarantined_amounts")


def publish_clean(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean table (replacing any earlier version) and return it as read back."""
    out = out_dir or output_root(spark, base_dir)
    return replace_table(clean_table(spark, base_dir), f"{out}/clean")


def clean_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the raw statistics and publish the clean table; returns the published rows."""
    return publish_clean(spark, base_dir)


def cleaned_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: the number of clean rows."""
    return clean_table(spark, base_dir).agg(F.count(F.lit(1)).alias("row_count"))


def preview_first_rows(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` clean rows, sorted by every column in table order, nulls first."""
    return first_rows(clean_table(spark, base_dir), n)


def iqr_fences(spark: SparkSession, base_dir: str, k: float = 1.5, rel_err: float = 0.01) -> DataFrame:
    """Interquartile fences of the clean amounts (approximate quartiles by default)."""
    return quality.iqr_fences(clean_table(spark, base_dir), "amount", k, rel_err)


def iqr_fences_exact(spark: SparkSession, base_dir: str, k: float = 1.5) -> DataFrame:
    """Interquartile fences of the clean amounts from exact quartiles."""
    return quality.iqr_fences(clean_table(spark, base_dir), "amount", k, 0.0)


def iqr_outliers(spark: SparkSession, base_dir: str, k: float = 1.5, rel_err: float = 0.01) -> DataFrame:
    """Clean rows whose amount lies strictly outside the fences."""
    return quality.iqr_outliers(clean_table(spark, base_dir), "amount", k, rel_err, keep="outliers")


def iqr_inliers(spark: SparkSession, base_dir: str, k: float = 1.5, rel_err: float = 0.01) -> DataFrame:
    """Clean table without its interquartile outliers (null amounts stay)."""
    return quality.iqr_outliers(clean_table(spark, base_dir), "amount", k, rel_err, keep="inliers")


def amount_text_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-numeric amount texts of the raw statistics and how often each occurs."""
    return cleaning.amount_text_profile(observations(spark, base_dir))


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null and blank counts per column of the raw statistics."""
    return quality.null_profile(observations(spark, base_dir))


def duplicate_row_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per commodity id: raw rows, exact repeats and repeats that differ only in outer spaces."""
    return quality.duplicate_row_report(observations(spark, base_dir))


def approx_amount_quantiles(spark: SparkSession, base_dir: str, rel_err: float = 0.01) -> DataFrame:
    """Approximate median and 90th percentile of clean amounts per attribute and unit."""
    return quality.grouped_quantiles(clean_table(spark, base_dir), ["attribute_id", "unit_id"], rel_err)


def approx_distinct_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct statistics per commodity id, beside its raw row count."""
    return quality.approx_distinct_statistics(observations(spark, base_dir))


def mixed_unit_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commodity, attribute and year combinations reported in more than one unit."""
    return quality.mixed_unit_series(clean_table(spark, base_dir))



def conformed_observations(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the clean statistics (table ``conformed``) after repairing the texts from their ids, so that missing, padded or
    upper-case texts neither lose rows nor split groups."""
    texts = {
        "commodity_id": read_table(spark, base_dir, "commodities").select("commodity_id", "commodity", "commodity_group", "group_desc"),
        "attribute_id": read_table(spark, base_dir, "attributes").select("attribute_id", "attribute"),
        "unit_id": read_table(spark, base_dir, "units").select("unit_id", "unit"),
        "geography_id": read_table(spark, base_dir, "geographies").select("geography_id", "geography"),
    }
    repaired = cleaning.with_canonical_texts(observations(spark, base_dir), texts, [("frequency_id", "frequency"), ("period_id", "period")])
    return replace_table(cleaning.clean_observations(repaired), f"{out_dir or output_root(spark, base_dir)}/conformed")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states what the job of the same name returns, over the tables
# registered as views under their names; the tests compare the jobs with them.

_TEXT = ["group_desc", "commodity_group", "geography", "commodity", "attribute", "unit", "frequency", "period", "amount"]
_ALL = [
    "group_id", "group_desc", "commodity_group_id", "commodity_group", "geography_id", "geography",
    "commodity_id", "commodity", "attribute_id", "attribute", "unit_id", "unit", "year", "frequency_id",
    "frequency", "period_id", "period", "amount", "released_at",
]
_TRIMMED = ", ".join(f"trim({c}, ' ') AS {c}" if c in _TEXT else c for c in _ALL)
_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in _ALL)
_STRIPPED = "regexp_replace(amount, '^\\s+|\\s+$', '', 'g')"
_NUMBER = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'"
AMOUNT_AS_DOUBLE_SQL = f"CASE WHEN regexp_full_match({_STRIPPED}, {_NUMBER}) THEN TRY_CAST({_STRIPPED} AS DOUBLE) END"
_TYPED = ", ".join(f"{AMOUNT_AS_DOUBLE_SQL} AS amount" if c == "amount" else c for c in _ALL)

# The clean table as a CTE named ``clean``.
CLEAN_CTE_SQL = f"""clean AS (
  SELECT {_TYPED}
  FROM (SELECT DISTINCT {_TRIMMED} FROM observations)
  WHERE {_NOT_NULL}
)"""

TRIM_STRINGS_SQL = f"SELECT {_TRIMMED} FROM observations"
DROP_DUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM observations"
DROP_ROWS_WITH_NULLS_SQL = f"SELECT * FROM observations WHERE {_NOT_NULL}"
DROP_NULLS_IN_KEY_COLUMNS_SQL = (
    "SELECT * FROM observations WHERE commodity_group IS NOT NULL AND geography IS NOT NULL "
    "AND year IS NOT NULL AND period IS NOT NULL AND amount IS NOT NULL"
)
CAST_AMOUNT_AND_YEAR_SQL = f"SELECT {_TYPED} FROM observations"
QUARANTINE_UNPARSABLE_AMOUNTS_SQL = f"""
SELECT *, CASE WHEN amount IS NULL THEN 'missing' ELSE 'not a number' END AS reason
FROM observations
WHERE amount IS NULL OR NOT regexp_full_match({_STRIPPED}, {_NUMBER})
"""
CLEAN_OBSERVATIONS_SQL = f"WITH {CLEAN_CTE_SQL} SELECT * FROM clean"
CLEANED_ROW_COUNT_SQL = f"WITH {CLEAN_CTE_SQL} SELECT count(*) AS row_count FROM clean"
PREVIEW_FIRST_ROWS_SQL = (
    f"WITH {CLEAN_CTE_SQL} SELECT * FROM clean ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in _ALL)
    + " LIMIT 20"
)
IQR_FENCES_EXACT_SQL = f"""
WITH {CLEAN_CTE_SQL},
ranked AS (
  SELECT amount, count(*) OVER (ORDER BY amount) AS cum, count(*) OVER () AS n
  FROM clean WHERE amount IS NOT NULL
),
q AS (
  SELECT min(amount) FILTER (WHERE cum >= 0.25 * n) AS q1, min(amount) FILTER (WHERE cum >= 0.75 * n) AS q3
  FROM ranked
)
SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q
"""
AMOUNT_TEXT_PROFILE_SQL = f"""
SELECT {_STRIPPED} AS amount_text, count(*) AS rows
FROM observations
WHERE amount IS NULL OR NOT regexp_full_match({_STRIPPED}, {_NUMBER})
GROUP BY 1
"""
NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    + (f"count(*) FILTER (WHERE regexp_full_match({c}, '\\s*'))" if c in _TEXT else "CAST(0 AS BIGINT)")
    + " AS blank_rows, count(*) AS rows FROM observations"
    for c in _ALL
)
DUPLICATE_ROW_REPORT_SQL = f"""
WITH per AS (SELECT commodity_id, count(*) AS rows FROM observations GROUP BY 1),
d AS (SELECT commodity_id, count(*) AS n FROM (SELECT DISTINCT * FROM observations) GROUP BY 1),
t AS (SELECT commodity_id, count(*) AS n FROM (SELECT DISTINCT {_TRIMMED} FROM observations) GROUP BY 1)
SELECT per.commodity_id, per.rows, per.rows - d.n AS exact_repeats, d.n - t.n AS trim_repeats
FROM per JOIN d USING (commodity_id) JOIN t USING (commodity_id)
"""
MIXED_UNIT_SERIES_SQL = f"""
WITH {CLEAN_CTE_SQL}
SELECT commodity_id, attribute_id, year, count(DISTINCT unit_id) AS units, count(*) AS rows
FROM clean GROUP BY 1, 2, 3 HAVING count(DISTINCT unit_id) >= 2
"""
