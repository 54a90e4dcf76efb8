"""Statistics in common units: latest converted figures, balance sheets, yield trends and world totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grainsilo.operators.aggregates import pivot_complete
from grainsilo.operators.geography import ancestor_pairs
from grainsilo.operators.models import forest_regressor, load_model, save_model
from grainsilo.plans.cleaning import CLEAN_CTE_SQL, clean_table
from grainsilo.schema import ANNUAL_FREQUENCY_ID, DEFAULT_AS_OF, DEFAULT_SEED, MAIN_GRAINS, STATISTIC_KEY
from grainsilo.sources import keep, output_root, read_table

# Base units of the conversion table.
THOUSAND_TONS_ID = 3
THOUSAND_ACRES_ID = 7
TONS_PER_ACRE_ID = 9
METRIC_TONS_A_SHORT_TON = 0.90718474

YIELD_ATTRIBUTE_ID = 14
HARVESTED_ATTRIBUTE_ID = 13

# Columns of a balance sheet and the attribute ids that fill them.
BALANCE_ATTRIBUTES = {
    "beginning_stocks": 11,
    "production": 1,
    "imports": 5,
    "domestic_use": 9,
    "exports": 4,
    "ending_stocks": 10,
}

FIGURE_KEY = ["geography_id", "commodity_id", "attribute_id", "year", "frequency_id", "period_id", "base_unit_id"]


def normalised_statistics_of(clean: DataFrame, conversions: DataFrame) -> DataFrame:
    """Latest figure of every statistic in its base unit.

    Rows whose commodity and unit have no conversion are left out; of several conversions the one with the
    least id counts.  A later release without a number does not hide an earlier figure.
    """
    factors = conversions.groupBy("commodity_id", "unit_id").agg(
        F.min(F.struct("conversion_id", "base_unit_id", "factor")).alias("_c")
    ).select("commodity_id", "unit_id", "_c.base_unit_id", "_c.factor")
    converted = clean.where(F.col("amount").isNotNull()).join(factors, ["commodity_id", "unit_id"])
    latest = F.max(F.struct("released_at", (F.col("amount") * F.col("factor")).alias("amount")))
    return converted.groupBy(*FIGURE_KEY).agg(latest.alias("_l")).select(*FIGURE_KEY, "_l.amount", "_l.released_at")


def normalised_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest figure of every statistic, converted so that areas can be compared and added."""
    clean = clean_table(spark, base_dir, [*STATISTIC_KEY, "amount", "released_at"])
    return normalised_statistics_of(clean, read_table(spark, base_dir, "unit_conversions"))


def supply_and_use(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balance sheet per area, commodity and period in 1,000 metric tons, with the stocks-to-use ratio.

    Missing figures stay null, and so does what is computed from them.
    """
    rows = normalised_statistics(spark, base_dir).where(
        (F.col("base_unit_id") == THOUSAND_TONS_ID) & F.col("attribute_id").isin(list(BALANCE_ATTRIBUTES.values()))
    )
    columns = [F.max(F.when(F.col("attribute_id") == i, F.col("amount"))).alias(c) for c, i in BALANCE_ATTRIBUTES.items()]
    sheet = rows.groupBy("geography_id", "commodity_id", "year", "frequency_id", "period_id").agg(*columns)
    use = F.col("domestic_use") + F.col("exports")
    supply = F.col("beginning_stocks") + F.col("production") + F.col("imports")
    return sheet.withColumn("stocks_to_use", F.when(use != 0, F.col("ending_stocks") / use)).withColumn(
        "balance_gap", supply - F.col("domestic_use") - F.col("exports") - F.col("ending_stocks")
    )


def yield_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each area's yearly yield per acre against the straight line through all its years.

    A series with fewer than three different years has no trend.
    """
    rows = normalised_statistics(spark, base_dir).where(
        (F.col("attribute_id") == YIELD_ATTRIBUTE_ID)
        & (F.col("base_unit_id") == TONS_PER_ACRE_ID)
        & (F.col("frequency_id") == ANNUAL_FREQUENCY_ID)
    )
    series = Window.partitionBy("geography_id", "commodity_id")
    line = F.avg("amount").over(series) + F.regr_slope("amount", "year").over(series) * (
        F.col("year") - F.avg("year").over(series)
    )
    trended = rows.withColumn("trend_yield", F.when(F.size(F.collect_set("year").over(series)) >= 3, line))
    return trended.select(
        "geography_id",
        "commodity_id",
        "year",
        "period_id",
        F.col("amount").alias("yield_per_acre"),
        "trend_yield",
        F.when(F.col("trend_yield") != 0, F.col("amount") / F.col("trend_yield")).alias("yield_ratio"),
    )


def unit_normalised_balance(spark: SparkSession, base_dir: str, commodities=MAIN_GRAINS) -> DataFrame:
    """Production and demand per year and main grain in 1,000 metric tons, adding areas without counting any twice.

    An area is left out where one that encloses it reports the same figure.
    """
    grains = read_table(spark, base_dir, "commodities").where(F.col("commodity").isin(list(commodities)))
    categories = read_table(spark, base_dir, "attribute_categories").where(F.col("category").isin("production", "demand"))
    figure = ["commodity_id", "attribute_id", "year"]
    rows = (
        normalised_statistics(spark, base_dir)
        .where((F.col("base_unit_id") == THOUSAND_TONS_ID) & (F.col("frequency_id") == ANNUAL_FREQUENCY_ID))
        .join(grains.select("commodity_id", "commodity").distinct(), "commodity_id")
        .join(categories.select("attribute_id", "category").distinct(), "attribute_id")
        .groupBy("geography_id", *figure, "commodity", "category")
        .agg(F.max(F.struct("released_at", "amount")).getField("amount").alias("amount"))
    )
    pairs = ancestor_pairs(read_table(spark, base_dir, "geographies"), level=None)
    enclosing = pairs.where(F.col("geography_id") != F.col("ancestor_id")).distinct()
    reported = rows.select(F.col("geography_id").alias("ancestor_id"), *figure)
    covered = (
        rows.select("geography_id", *figure)
        .join(enclosing, "geography_id")
        .join(reported, ["ancestor_id", *figure], "left_semi")
        .select("geography_id", *figure)
    )
    counted = rows.join(covered, ["geography_id", *figure], "left_anti")
    return pivot_complete(
        counted, ["year", "commodity"], "category", "amount", {"production": "production", "demand": "demand"}
    )


USE_FEATURES = ["year", "production", "commodity_id"]


def missing_use_of(sheet: DataFrame, saved: str, seed: int = DEFAULT_SEED, trees: int = 100, train: bool = True) -> DataFrame:
    """Estimated domestic use, in 1,000 metric tons, of the rows of a balance sheet that have production but no use.

    A random forest learns from the rows where use is known.  It is saved under ``saved`` with its seed and number of training rows, and
    every estimate comes from the saved model; with ``train=False`` from the one saved before.  Without a model there are no estimates.
    """
    spark, key = sheet.sparkSession, ["geography_id", "commodity_id", "year", "period_id", "production"]
    rows = keep(sheet.where(F.col("production").isNotNull()).select(*key, "domestic_use"))
    known = rows.where(F.col("domestic_use").isNotNull())
    learnt = known.count() if train else 0
    if learnt:
        save_model(forest_regressor(known, USE_FEATURES, "domestic_use", trees, seed), saved, seed=seed, training_rows=learnt)
    model = load_model(spark, saved) if learnt or not train else None
    unknown = rows.where(F.col("domestic_use").isNull()).select(*key)
    if model is None:
        return unknown.withColumn("estimated_use", F.lit(None).cast("double")).limit(0)
    return model[0].transform(unknown).select(*key, F.col("prediction").alias("estimated_use"))


def missing_use_estimates(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED, trees: int = 100, out_dir: str | None = None) -> DataFrame:
    """Yearly domestic use of the main grains where an area published its production but not its use, from a saved model."""
    grains = read_table(spark, base_dir, "commodities").where(F.col("commodity").isin(list(MAIN_GRAINS))).select("commodity_id").distinct()
    sheet = supply_and_use(spark, base_dir).where(F.col("frequency_id") == ANNUAL_FREQUENCY_ID).join(grains, "commodity_id", "left_semi")
    return missing_use_of(sheet, f"{out_dir or output_root(spark, base_dir)}/use_model", seed, trees)


SERIES = ["geography_id", "commodity_id", "attribute_id", "frequency_id", "period_id", "base_unit_id"]


def suspect_figures_of(figures: DataFrame) -> DataFrame:
    """Figures that differ in sign from the median of their neighbours in the series, or 100 times in size.

    Neighbours are the three figures before and the three after in year order.  Figures with fewer than three neighbours, and those
    where the figure or the median is 0, are never suspect.
    """
    order = Window.partitionBy(*SERIES).orderBy("year")
    near = F.array_compact(F.array(*[f("amount", i).over(order) for f in (F.lag, F.lead) for i in (1, 2, 3)]))
    middle = F.floor(F.size("_near") / 2).cast("int")
    median = F.when(F.size("_near") % 2 == 1, F.get("_near", middle)).otherwise((F.get("_near", middle - 1) + F.get("_near", middle)) / 2)
    compared = figures.withColumn("_near", F.array_sort(near)).where(F.size("_near") >= 3).withColumn("expected", median)
    size, usual = F.abs("amount"), F.abs("expected")
    reason = F.when(F.signum("amount") != F.signum("expected"), "sign").when((size >= 100 * usual) | (usual >= 100 * size), "scale")
    known = compared.where((F.col("amount") != 0) & (F.col("expected") != 0)).withColumn("reason", reason)
    return known.where(F.col("reason").isNotNull()).select(*SERIES, "year", "amount", "expected", "reason")


def suspect_figures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published figures that are probably mistakes, such as a wrong unit or sign."""
    return suspect_figures_of(normalised_statistics(spark, base_dir))


def production_outlook(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Expected harvest of every area and commodity in the year after ``as_of``: trend yield times the acreage harvested last.

    The trend is the straight line through all yields; at least three different years are needed.
    """
    year = int(as_of[:4])
    rows = normalised_statistics(spark, base_dir).where((F.col("frequency_id") == ANNUAL_FREQUENCY_ID) & (F.col("year") <= year))
    of = lambda attribute, unit, value: F.when((F.col("attribute_id") == attribute) & (F.col("base_unit_id") == unit), value)
    latest = lambda attribute, unit: F.max(of(attribute, unit, F.struct("year", "released_at", "amount")))
    yields, years = (of(YIELD_ATTRIBUTE_ID, TONS_PER_ACRE_ID, F.col(c)) for c in ("amount", "year"))
    areas = rows.groupBy("geography_id", "commodity_id").agg(
        F.count_distinct(years).alias("years"),
        (F.avg(yields) + F.regr_slope(yields, years) * (year + 1 - F.avg(years))).alias("line"),
        latest(HARVESTED_ATTRIBUTE_ID, THOUSAND_ACRES_ID).alias("acres"),
        latest(BALANCE_ATTRIBUTES["production"], THOUSAND_TONS_ID).alias("last"),
    )
    known = areas.where((F.col("years") >= 3) & F.col("acres").isNotNull()).withColumn("trend_yield", F.greatest("line", F.lit(0.0)))
    return known.select(
        "geography_id", "commodity_id", F.lit(year + 1).alias("year"), "trend_yield", F.col("acres.amount").alias("harvested_acres"),
        F.col("acres.year").alias("acres_year"), (F.col("trend_yield") * F.col("acres.amount") * METRIC_TONS_A_SHORT_TON).alias("expected_production"),
        F.col("last.amount").alias("last_production"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_NORMALISED_CTE_SQL = f"""{CLEAN_CTE_SQL},
factors AS (
  SELECT commodity_id, unit_id, arg_min(base_unit_id, conversion_id) AS base_unit_id, arg_min(factor, conversion_id) AS factor
  FROM unit_conversions GROUP BY ALL
),
normalised AS (
  SELECT geography_id, commodity_id, attribute_id, year, frequency_id, period_id, base_unit_id,
         amount * factor AS amount, released_at
  FROM clean JOIN factors USING (commodity_id, unit_id)
  WHERE amount IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY geography_id, commodity_id, attribute_id, year, frequency_id, period_id, base_unit_id
    ORDER BY released_at DESC, amount * factor DESC) = 1
)"""
NORMALISED_STATISTICS_SQL = f"WITH {_NORMALISED_CTE_SQL} SELECT * FROM normalised"
SUPPLY_AND_USE_SQL = f"""
WITH {_NORMALISED_CTE_SQL},
sheet AS (
  SELECT geography_id, commodity_id, year, frequency_id, period_id,
         max(amount) FILTER (WHERE attribute_id = 11) AS beginning_stocks,
         max(amount) FILTER (WHERE attribute_id = 1) AS production,
         max(amount) FILTER (WHERE attribute_id = 5) AS imports,
         max(amount) FILTER (WHERE attribute_id = 9) AS domestic_use,
         max(amount) FILTER (WHERE attribute_id = 4) AS exports,
         max(amount) FILTER (WHERE attribute_id = 10) AS ending_stocks
  FROM normalised WHERE base_unit_id = 3 AND attribute_id IN (1, 4, 5, 9, 10, 11)
  GROUP BY ALL
)
SELECT *, ending_stocks / nullif(domestic_use + exports, 0) AS stocks_to_use,
       beginning_stocks + production + imports - domestic_use - exports - ending_stocks AS balance_gap
FROM sheet
"""
YIELD_TREND_SQL = f"""
WITH {_NORMALISED_CTE_SQL},
points AS (SELECT * FROM normalised WHERE attribute_id = 14 AND base_unit_id = 9 AND frequency_id = 1),
lines AS (
  SELECT geography_id, commodity_id, regr_slope(amount, year) AS slope, avg(amount) AS mean, avg(year) AS middle
  FROM points GROUP BY ALL HAVING count(DISTINCT year) >= 3
)
SELECT geography_id, commodity_id, year, period_id, amount AS yield_per_acre,
       mean + slope * (year - middle) AS trend_yield,
       amount / nullif(mean + slope * (year - middle), 0) AS yield_ratio
FROM points LEFT JOIN lines USING (geography_id, commodity_id)
"""
UNIT_NORMALISED_BALANCE_SQL = f"""
WITH RECURSIVE {_NORMALISED_CTE_SQL},
areas AS (
  SELECT geography_id, parent_id AS ancestor_id FROM geographies WHERE parent_id IS NOT NULL
  UNION
  SELECT a.geography_id, g.parent_id FROM areas a JOIN geographies g ON g.geography_id = a.ancestor_id
  WHERE g.parent_id IS NOT NULL
),
figures AS (
  SELECT n.geography_id, n.commodity_id, n.attribute_id, n.year, commodity, category, n.amount
  FROM normalised n
  JOIN (SELECT DISTINCT commodity_id, commodity FROM commodities) USING (commodity_id)
  JOIN (SELECT DISTINCT attribute_id, category FROM attribute_categories) USING (attribute_id)
  WHERE base_unit_id = 3 AND frequency_id = 1 AND commodity IN ('Oats', 'Corn', 'Barley', 'Sorghum')
    AND category IN ('production', 'demand')
  QUALIFY row_number() OVER (
    PARTITION BY n.geography_id, n.commodity_id, n.attribute_id, n.year ORDER BY released_at DESC, n.amount DESC) = 1
),
counted AS (
  SELECT * FROM figures f WHERE NOT EXISTS (
    SELECT 1 FROM areas a JOIN figures o ON o.geography_id = a.ancestor_id
    WHERE a.geography_id = f.geography_id AND a.ancestor_id <> f.geography_id
      AND o.commodity_id = f.commodity_id AND o.attribute_id = f.attribute_id AND o.year = f.year)
)
SELECT year, commodity, sum(amount) FILTER (WHERE category = 'production') AS production,
       sum(amount) FILTER (WHERE category = 'demand') AS demand
FROM counted GROUP BY ALL HAVING production IS NOT NULL AND demand IS NOT NULL
"""
SUSPECT_FIGURES_SQL = f"""
WITH {_NORMALISED_CTE_SQL},
placed AS (
  SELECT *, row_number() OVER (PARTITION BY geography_id, commodity_id, attribute_id, frequency_id, period_id, base_unit_id ORDER BY year) AS place
  FROM normalised
),
compared AS (
  SELECT a.geography_id, a.commodity_id, a.attribute_id, a.frequency_id, a.period_id, a.base_unit_id, a.year, a.amount,
         median(b.amount) AS expected
  FROM placed a JOIN placed b USING (geography_id, commodity_id, attribute_id, frequency_id, period_id, base_unit_id)
  WHERE a.place <> b.place AND abs(a.place - b.place) <= 3
  GROUP BY ALL HAVING count(*) >= 3
)
SELECT *, CASE WHEN sign(amount) <> sign(expected) THEN 'sign' ELSE 'scale' END AS reason FROM compared
WHERE amount <> 0 AND expected <> 0
  AND (sign(amount) <> sign(expected) OR abs(amount) >= 100 * abs(expected) OR abs(expected) >= 100 * abs(amount))
"""
PRODUCTION_OUTLOOK_SQL = f"""
WITH {_NORMALISED_CTE_SQL},
annual AS (SELECT * FROM normalised WHERE frequency_id = 1 AND year <= 2025),
lines AS (
  SELECT geography_id, commodity_id, greatest(avg(amount) + regr_slope(amount, year) * (2026 - avg(year)), 0) AS trend_yield
  FROM annual WHERE attribute_id = 14 AND base_unit_id = 9 GROUP BY ALL HAVING count(DISTINCT year) >= 3
),
latest AS (
  SELECT * FROM annual
  QUALIFY row_number() OVER (PARTITION BY geography_id, commodity_id, attribute_id, base_unit_id ORDER BY year DESC, released_at DESC, amount DESC) = 1
)
SELECT l.geography_id, l.commodity_id, 2026 AS year, trend_yield, a.amount AS harvested_acres, a.year AS acres_year,
       trend_yield * a.amount * 0.90718474 AS expected_production, p.amount AS last_production
FROM lines l
JOIN latest a ON a.geography_id = l.geography_id AND a.commodity_id = l.commodity_id AND a.attribute_id = 13 AND a.base_unit_id = 7
LEFT JOIN latest p ON p.geography_id = l.geography_id AND p.commodity_id = l.commodity_id AND p.attribute_id = 1 AND p.base_unit_id = 3
"""
