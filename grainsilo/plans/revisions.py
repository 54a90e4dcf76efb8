"""Latest releases: the published latest-value table, revision histories and checks on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainsilo.operators import aggregates, latest
from grainsilo.operators.selection import attribute_category
from grainsilo.plans.cleaning import CLEAN_CTE_SQL, clean_table
from grainsilo.schema import (
    ANNUAL_FREQUENCY_ID,
    MAIN_GRAINS,
    NATIONAL_ID,
    REST_OF_WORLD_ID,
    WORLD_ID,
)
from grainsilo.sources import keep, output_root, read_table, replace_table

DEFAULT_CUTOFF = "2024-01-01 00:00:00"


def upsert_latest_statistics(
    spark: SparkSession, base_dir: str, cutoff: str = DEFAULT_CUTOFF, out_dir: str | None = None
) -> DataFrame:
    """Build the latest-value table from rows released before ``cutoff``, then merge the rows
    released at or after it: revised keys updated, new keys inserted, others kept.

    Returns the merged table as read back; it does not depend on ``cutoff``.
    """
    out = out_dir or output_root(spark, base_dir)
    path = f"{out}/latest_statistics"
    clean = clean_table(spark, base_dir)
    cut = F.to_timestamp(F.lit(cutoff))
    target = replace_table(latest.latest_per_key(clean.where(F.col("released_at") < cut)), path)
    # The merge reads the new release several times: clean it once.
    merged = latest.merge_latest(target, keep(clean.where(F.col("released_at") >= cut)))
    return replace_table(merged, path).select(*latest.LATEST_COLUMNS)


def latest_statistics_of(clean: DataFrame) -> DataFrame:
    return latest.latest_per_key(clean)


def revision_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics published more than once: versions and first/last release and amount."""
    return latest.revision_history(clean_table(spark, base_dir))


def national_balance_latest(spark: SparkSession, base_dir: str, commodities=MAIN_GRAINS) -> DataFrame:
    """National annual production and demand per main grain and unit from latest releases only.

    Texts come from the dimension tables (fixed, a few dozen rows), so revisions
    and padding in the delivered text cannot split a statistic.
    """
    latest_rows = latest_statistics_of(clean_table(spark, base_dir)).where(
        (F.col("geography_id") == NATIONAL_ID)
        & (F.col("frequency_id") == ANNUAL_FREQUENCY_ID)
        & F.col("amount").isNotNull()
    )
    commodities_t = read_table(spark, base_dir, "commodities").select("commodity_id", "commodity")
    attributes_t = read_table(spark, base_dir, "attributes").select("attribute_id", "attribute")
    labelled = (
        latest_rows.join(commodities_t, "commodity_id")
        .join(attributes_t, "attribute_id")
        .where(F.col("commodity").isin(list(commodities)))
        .withColumn("category", attribute_category("attribute"))
        .where(F.col("category").isNotNull())
    )
    return aggregates.pivot_complete(
        labelled, ["year", "commodity", "unit_id"], "category", "amount", {"Production": "production", "Demand": "demand"}
    ).select("year", "commodity", "unit_id", "production", "demand")


def world_total_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """World against United States plus rest of world, per statistic, from latest releases."""
    latest_rows = latest_statistics_of(clean_table(spark, base_dir)).where(
        F.col("geography_id").isin(WORLD_ID, NATIONAL_ID, REST_OF_WORLD_ID) & F.col("amount").isNotNull()
    )
    key = ["commodity_id", "attribute_id", "unit_id", "year", "frequency_id", "period_id"]

    def at(geo_id: int):
        return F.max(F.when(F.col("geography_id") == geo_id, F.col("amount")))

    wide = latest_rows.groupBy(*key).agg(
        at(WORLD_ID).alias("world"), at(NATIONAL_ID).alias("us"), at(REST_OF_WORLD_ID).alias("rest")
    )
    return wide.dropna(subset=["world", "us", "rest"]).withColumn(
        "gap", F.col("world") - (F.col("us") + F.col("rest"))
    )


def statistic_validity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods in which each published amount was the valid one; they reproduce the statistics as known at any time."""
    return latest.validity_periods(clean_table(spark, base_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_KEY = "geography_id, commodity_id, attribute_id, unit_id, year, frequency_id, period_id"
LATEST_CTE_SQL = f"""{CLEAN_CTE_SQL},
latest AS (
  SELECT {_KEY},
         arg_max_null(amount, (released_at, amount IS NOT NULL, amount)) AS amount,
         max(released_at) AS released_at, count(*) AS versions
  FROM clean GROUP BY ALL
)"""
UPSERT_LATEST_STATISTICS_SQL = f"WITH {LATEST_CTE_SQL} SELECT * FROM latest"
REVISION_HISTORY_SQL = f"""
WITH {CLEAN_CTE_SQL}
SELECT {_KEY}, count(*) AS versions, min(released_at) AS first_released_at, max(released_at) AS last_released_at,
       arg_min_null(amount, (released_at, amount IS NULL, -amount)) AS first_amount,
       arg_max_null(amount, (released_at, amount IS NOT NULL, amount)) AS last_amount
FROM clean GROUP BY ALL HAVING count(*) >= 2
"""
WORLD_TOTAL_CONSISTENCY_SQL = f"""
WITH {LATEST_CTE_SQL},
w AS (
  SELECT commodity_id, attribute_id, unit_id, year, frequency_id, period_id,
         max(amount) FILTER (WHERE geography_id = 1) AS world,
         max(amount) FILTER (WHERE geography_id = 2) AS us,
         max(amount) FILTER (WHERE geography_id = 3) AS rest
  FROM latest WHERE amount IS NOT NULL AND geography_id IN (1, 2, 3) GROUP BY ALL
)
SELECT *, world - (us + rest) AS gap FROM w WHERE world IS NOT NULL AND us IS NOT NULL AND rest IS NOT NULL
"""
NATIONAL_BALANCE_LATEST_SQL = f"""
WITH {LATEST_CTE_SQL},
labelled AS (
  SELECT l.year, c.commodity, l.unit_id, l.amount,
         CASE WHEN contains(a.attribute, 'Production') THEN 'Production'
              WHEN regexp_matches(a.attribute, 'Use|Utilization|Export|Feed|Residual|Food|Seed|Industrial') THEN 'Demand'
         END AS category
  FROM latest l JOIN commodities c USING (commodity_id) JOIN attributes a USING (attribute_id)
  WHERE l.geography_id = 2 AND l.frequency_id = 1 AND l.amount IS NOT NULL
    AND c.commodity IN ('Oats', 'Corn', 'Barley', 'Sorghum')
)
SELECT year, commodity, unit_id,
       sum(amount) FILTER (WHERE category = 'Production') AS production,
       sum(amount) FILTER (WHERE category = 'Demand') AS demand
FROM labelled GROUP BY 1, 2, 3 HAVING production IS NOT NULL AND demand IS NOT NULL
"""
STATISTIC_VALIDITY_SQL = f"""
WITH {CLEAN_CTE_SQL},
releases AS (
  SELECT geography_id, commodity_id, attribute_id, unit_id, year, frequency_id, period_id, released_at, max(amount) AS amount FROM clean GROUP BY ALL
),
marked AS (
  SELECT *, lag(amount) OVER w AS earlier, row_number() OVER w AS place FROM releases
  WINDOW w AS (PARTITION BY geography_id, commodity_id, attribute_id, unit_id, year, frequency_id, period_id ORDER BY released_at)
)
SELECT geography_id, commodity_id, attribute_id, unit_id, year, frequency_id, period_id, amount, released_at AS valid_from,
       lead(released_at) OVER (PARTITION BY geography_id, commodity_id, attribute_id, unit_id, year, frequency_id, period_id ORDER BY released_at) AS valid_to
FROM marked WHERE place = 1 OR amount IS DISTINCT FROM earlier
"""
