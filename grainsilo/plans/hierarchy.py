"""Geography hierarchy jobs and checks of the raw statistics against the dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainsilo.operators import geography, quality
from grainsilo.plans.cleaning import clean_table
from grainsilo.sources import observations, output_root, read_table, replace_table

DIMENSION_TABLES = ("commodities", "attributes", "units", "geographies")


def _dimensions(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, base_dir, name) for name in DIMENSION_TABLES}


def geography_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every geography's chain of enclosing areas: root, depth and readable path."""
    return geography.geography_paths(read_table(spark, base_dir, "geographies"))


def geography_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annual district production rolled up through every enclosing area, per grain, year and unit."""
    geos = read_table(spark, base_dir, "geographies")
    districts = geos.where(F.col("level") == 2).select("geography_id")
    rows = (
        clean_table(spark, base_dir)
        .where((F.col("attribute") == "Production") & (F.col("frequency") == "Annual") & F.col("amount").isNotNull())
        .join(districts, "geography_id", "left_semi")
    )
    pairs = geography.ancestor_pairs(geos, level=2)
    return geography.rollup_to_ancestors(rows, pairs, ["commodity_id", "year", "unit_id"]).select(
        "ancestor_id", "commodity_id", "year", "unit_id", "total", "rows", "districts"
    )


def dimension_text_mismatches(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the validation report of raw texts that differ from their id's canonical text."""
    out = out_dir or output_root(spark, base_dir)
    report = quality.dimension_text_mismatches(observations(spark, base_dir), _dimensions(spark, base_dir))
    return replace_table(report, f"{out}/dimension_text_mismatches")


def orphan_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids used by the raw statistics that their dimension table does not list."""
    return quality.orphan_ids(observations(spark, base_dir), _dimensions(spark, base_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DIMENSIONS = [
    ("commodity", "commodity_id", "commodity", "commodities"),
    ("attribute", "attribute_id", "attribute", "attributes"),
    ("unit", "unit_id", "unit", "units"),
    ("geography", "geography_id", "geography", "geographies"),
]
DIMENSION_TEXT_MISMATCHES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS dimension, CAST(o.{id_col} AS BIGINT) AS id, o.{text} AS observed,
               d.{text} AS canonical, count(*) AS rows
        FROM observations o LEFT JOIN {table} d ON o.{id_col} = d.{id_col}
        WHERE o.{text} IS DISTINCT FROM d.{text} OR d.{text} IS NULL
        GROUP BY ALL"""
    for name, id_col, text, table in _DIMENSIONS
)
ORPHAN_IDS_SQL = " UNION ALL ".join(
    f"""SELECT '{id_col}' AS id_column, CAST({id_col} AS BIGINT) AS id, count(*) AS rows FROM observations
        WHERE {id_col} IS NOT NULL AND {id_col} NOT IN (SELECT {id_col} FROM {table}) GROUP BY ALL"""
    for _name, id_col, _text, table in _DIMENSIONS
)
