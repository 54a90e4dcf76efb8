"""Selections, balances, bands and production trends over the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainsilo.operators import aggregates, bands, selection
from grainsilo.plans.cleaning import CLEAN_CTE_SQL, clean_table
from grainsilo.schema import MAIN_GRAINS, NATIONAL_GEOGRAPHY
from grainsilo.sources import output_root, replace_table

BALANCE_COLUMNS = {"Production": "production", "Demand": "demand"}


def commodity_filter(spark: SparkSession, base_dir: str, commodities=MAIN_GRAINS) -> DataFrame:
    """Clean rows of the main grains (exact text match after cleaning)."""
    return selection.commodity_filter(clean_table(spark, base_dir), commodities)


def price_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annual national price history of the main grains: year, commodity, amount."""
    return selection.price_series(clean_table(spark, base_dir))


def production_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production rows of the main grain groups outside the rest-of-world aggregate."""
    return selection.production_series(clean_table(spark, base_dir))


def classify_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main-grain clean rows labelled Production or Demand: year, commodity, attribute, amount, category."""
    return selection.classify_attributes(clean_table(spark, base_dir)).select(
        "year", "commodity", "attribute", "amount", "category"
    )


def category_totals_of(clean: DataFrame) -> DataFrame:
    classified = selection.classify_attributes(clean)
    return aggregates.grouped_sum(classified, ["year", "commodity", "category"], "amount", "total")


def category_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total classified amount per year, commodity and category (units are not converted)."""
    return category_totals_of(clean_table(spark, base_dir))


def production_demand_pivot_of(clean: DataFrame) -> DataFrame:
    totals = category_totals_of(clean)
    return aggregates.pivot_complete(totals, ["year", "commodity"], "category", "total", BALANCE_COLUMNS)


def production_demand_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year and main grain with production and demand totals side by side; complete pairs only."""
    return production_demand_pivot_of(clean_table(spark, base_dir))


def scoped_balance_pivot(
    spark: SparkSession, base_dir: str, geography: str = NATIONAL_GEOGRAPHY, frequency: str = "Annual"
) -> DataFrame:
    """Production and demand per year, main grain and unit within one geography and frequency,
    so that totals never add different scales."""
    classified = selection.classify_attributes(clean_table(spark, base_dir)).where(
        (F.col("geography") == geography) & (F.col("frequency") == frequency)
    )
    return aggregates.pivot_complete(
        classified, ["year", "commodity", "unit"], "category", "amount", BALANCE_COLUMNS
    ).select("year", "commodity", "unit", "production", "demand")


def production_band_cuts(spark: SparkSession, base_dir: str, rel_err: float = 0.01) -> DataFrame:
    """Global 0.33 and 0.66 cuts of production amounts (approximate, rank error ``rel_err``)."""
    return bands.band_cuts(selection.production_series(clean_table(spark, base_dir)), rel_err=rel_err)


def production_bands(spark: SparkSession, base_dir: str, rel_err: float = 0.01) -> DataFrame:
    """Every production row with its Low / Medium / High band."""
    return bands.production_bands(selection.production_series(clean_table(spark, base_dir)), rel_err)


def production_trends_of(clean: DataFrame, rel_err: float = 0.01) -> DataFrame:
    """Band summary per year, grain group and geography from a clean table."""
    series = selection.production_series(clean)
    return bands.band_summary(bands.production_bands(series, rel_err))


def production_trends(
    spark: SparkSession, base_dir: str, rel_err: float = 0.01, out_dir: str | None = None
) -> DataFrame:
    """Publish the trends table: mean production and High/Low band counts per year, grain and region."""
    out = out_dir or output_root(spark, base_dir)
    return replace_table(production_trends_of(clean_table(spark, base_dir), rel_err), f"{out}/trends")


def production_trends_exact_cuts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production trends with exact band cuts, for repeatable reports."""
    return production_trends_of(clean_table(spark, base_dir), rel_err=0.0)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_GRAINS = "('Oats', 'Corn', 'Barley', 'Sorghum')"
_DEMAND = "regexp_matches(attribute, 'Use|Utilization|Export|Feed|Residual|Food|Seed|Industrial')"
_CATEGORY = f"CASE WHEN contains(attribute, 'Production') THEN 'Production' WHEN {_DEMAND} THEN 'Demand' END"

COMMODITY_FILTER_SQL = f"WITH {CLEAN_CTE_SQL} SELECT * FROM clean WHERE commodity IN {_GRAINS}"
PRICE_SERIES_SQL = f"""
WITH {CLEAN_CTE_SQL}
SELECT year, commodity, amount FROM clean
WHERE commodity IN {_GRAINS} AND frequency = 'Annual' AND geography = 'United States'
  AND contains(attribute, 'Price') AND year IS NOT NULL AND commodity IS NOT NULL AND amount IS NOT NULL
"""
PRODUCTION_SERIES_CTE_SQL = f"""{CLEAN_CTE_SQL},
series AS (
  SELECT commodity_group, geography, year, period, amount FROM clean
  WHERE attribute = 'Production' AND geography <> 'World less U.S.' AND commodity_group IN {_GRAINS}
    AND commodity_group IS NOT NULL AND geography IS NOT NULL AND year IS NOT NULL
    AND period IS NOT NULL AND amount IS NOT NULL
)"""
PRODUCTION_SERIES_SQL = f"WITH {PRODUCTION_SERIES_CTE_SQL} SELECT * FROM series"
CLASSIFIED_CTE_SQL = f"""{CLEAN_CTE_SQL},
classified AS (
  SELECT *, {_CATEGORY} AS category FROM clean WHERE commodity IN {_GRAINS} AND {_CATEGORY} IS NOT NULL
)"""
CLASSIFY_ATTRIBUTES_SQL = f"WITH {CLASSIFIED_CTE_SQL} SELECT year, commodity, attribute, amount, category FROM classified"
CATEGORY_TOTALS_SQL = (
    f"WITH {CLASSIFIED_CTE_SQL} SELECT year, commodity, category, sum(amount) AS total FROM classified GROUP BY 1, 2, 3"
)
PIVOT_CTE_SQL = f"""{CLASSIFIED_CTE_SQL},
totals AS (SELECT year, commodity, category, sum(amount) AS total FROM classified GROUP BY 1, 2, 3),
paired AS (
  SELECT year, commodity,
         sum(total) FILTER (WHERE category = 'Production') AS production,
         sum(total) FILTER (WHERE category = 'Demand') AS demand
  FROM totals GROUP BY 1, 2
  HAVING production IS NOT NULL AND demand IS NOT NULL
)"""
PRODUCTION_DEMAND_PIVOT_SQL = f"WITH {PIVOT_CTE_SQL} SELECT * FROM paired"
SCOPED_BALANCE_PIVOT_SQL = f"""
WITH {CLASSIFIED_CTE_SQL}
SELECT year, commodity, unit,
       sum(amount) FILTER (WHERE category = 'Production') AS production,
       sum(amount) FILTER (WHERE category = 'Demand') AS demand
FROM classified WHERE geography = 'United States' AND frequency = 'Annual'
GROUP BY 1, 2, 3 HAVING production IS NOT NULL AND demand IS NOT NULL
"""
EXACT_TRENDS_CTE_SQL = f"""{PRODUCTION_SERIES_CTE_SQL},
ranked AS (SELECT amount, count(*) OVER (ORDER BY amount) AS cum, count(*) OVER () AS n FROM series),
cuts AS (
  SELECT min(amount) FILTER (WHERE cum >= 0.33 * n) AS low_cut, min(amount) FILTER (WHERE cum >= 0.66 * n) AS high_cut
  FROM ranked
),
banded AS (
  SELECT series.*, CASE WHEN amount <= low_cut THEN 'Low' WHEN amount <= high_cut THEN 'Medium' ELSE 'High' END AS band
  FROM series, cuts
),
trends AS (
  SELECT year, commodity_group AS commodity, geography AS region, avg(amount) AS avg_production,
         count(*) FILTER (WHERE band = 'High') AS high_count, count(*) FILTER (WHERE band = 'Low') AS low_count
  FROM banded GROUP BY year, commodity_group, geography
)"""
PRODUCTION_TRENDS_EXACT_CUTS_SQL = f"WITH {EXACT_TRENDS_CTE_SQL} SELECT * FROM trends"
