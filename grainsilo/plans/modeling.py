"""Price forecast, demand model and production-level model, with their training sets and scores.

Defaults follow the published analyses: 100 boosted rounds for prices, 100-tree
forests for demand and bands, seed 42, an 80/20 split.  Note that the price
training set copies each annual price to twelve months *before* the split, so
copies of one price land on both sides and the default scores flatter the model;
``price_forecast_keyed_split`` trains on a split keyed by year and commodity.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainsilo.operators import bands, features, metrics, models, ranking, selection
from grainsilo.plans.analysis import PIVOT_CTE_SQL, production_demand_pivot_of
from grainsilo.plans.cleaning import CLEAN_CTE_SQL, clean_table
from grainsilo.schema import BAND_LABELS, DEFAULT_AS_OF, DEFAULT_SEED, MAIN_GRAINS
from grainsilo.sources import cut_lineage, output_root, replace_table
from grainsilo.sources.sinks import keep

PRICE_FEATURES = ["year", "commodity_index", "sin_month", "cos_month"]
DEMAND_FEATURES = ["year", "production", "commodity_index"]
BAND_CATEGORICAL = ["commodity_group", "geography", "period"]
FORECAST_COLUMNS = ["year", "month", "commodity", "commodity_index", "sin_month", "cos_month"]


@dataclass
class ModelRun:
    """Result of one training run: output rows, held-out scores, held-out scored rows."""

    output: DataFrame
    scores: DataFrame
    held_out: DataFrame


# ---------------------------------------------------------------- price model


def price_training_set_of(clean: DataFrame) -> DataFrame:
    return features.price_training_set(selection.price_series(clean))


def price_model_run(
    clean: DataFrame,
    as_of: str = DEFAULT_AS_OF,
    seed: int = DEFAULT_SEED,
    rounds: int = 100,
    keyed: bool = False,
    save_to: str | None = None,
) -> ModelRun:
    """Fit the boosted price model and forecast every month of the year after ``as_of``.

    ``keyed=False`` holds out exactly a fifth of the rows (rounded up);
    ``keyed=True`` holds out about a fifth of the (year, commodity) keys.  The fitted model is saved under ``save_to``.
    """
    # The price history is small: keep it, so that codes, copies and grid do not read the raw table again.
    history = cut_lineage(selection.price_series(clean))
    training = features.price_training_set(history)
    if keyed:
        split = ranking.keyed_split(training, ["year", "commodity"], 0.2, seed)
    else:
        split = ranking.exact_size_split(training, 0.2, seed)
    split = cut_lineage(split)
    train = split.where(~F.col("is_test")).drop("is_test")
    test = split.where(F.col("is_test")).drop("is_test")
    if train.isEmpty():
        held_out = test.withColumn("prediction", F.lit(None).cast("double"))
        nothing = features.forecast_grid(training, as_of).select(*FORECAST_COLUMNS, F.lit(None).cast("double").alias("predicted_price"))
        return ModelRun(nothing.limit(0), metrics.regression_metrics(held_out, "amount", "prediction"), held_out)
    model = models.boosted_regressor(train, PRICE_FEATURES, "amount", rounds, seed)
    if save_to:
        models.save_model(model, save_to, seed=seed, training_rows=train.count(), last_year=train.agg(F.max("year")).first()[0])
    held_out = model.transform(test).select(*test.columns, F.col("prediction"))
    scores = metrics.regression_metrics(held_out, "amount", "prediction")
    return ModelRun(priced_grid(model, training, as_of), scores, held_out)


def priced_grid(model: PipelineModel, training: DataFrame, as_of: str) -> DataFrame:
    """The model's price of every grain in ``training`` for every month of the year after ``as_of``."""
    grid = features.forecast_grid(training, as_of)
    return model.transform(grid).select(*FORECAST_COLUMNS, F.col("prediction").alias("predicted_price"))


def forecast_from_saved(clean: DataFrame, saved: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The price forecast of the newest model saved under ``saved``, without training.

    ``clean`` gives the grains with a price history and their codes.
    """
    found = models.load_model(clean.sparkSession, saved)
    if found is None:
        raise FileNotFoundError(f"no price model under {saved}")
    return priced_grid(found[0], price_training_set_of(clean), as_of)


def price_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annual national prices copied to months 1-12 with commodity code and month encodings."""
    return price_training_set_of(clean_table(spark, base_dir))


def forecast_grid(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rows to forecast: every grain with price history times every month of next year."""
    return features.forecast_grid(price_training_set_of(clean_table(spark, base_dir)), as_of)


def keyed_random_split(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Price training rows with ``is_test`` from a seeded hash of (year, commodity)."""
    return ranking.keyed_split(price_training_set_of(clean_table(spark, base_dir)), ["year", "commodity"], 0.2, seed)


def exact_size_split(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Price training rows with exactly ceil(n/5) flagged ``is_test``."""
    return ranking.exact_size_split(price_training_set_of(clean_table(spark, base_dir)), 0.2, seed)


def price_forecast(
    spark: SparkSession,
    base_dir: str,
    as_of: str = DEFAULT_AS_OF,
    seed: int = DEFAULT_SEED,
    rounds: int = 100,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the monthly price forecast of the main grains for the year after ``as_of``
    (table ``forecast``), its held-out scores (table ``price_metrics``) and the fitted model (``price_model``)."""
    out = out_dir or output_root(spark, base_dir)
    run = price_model_run(clean_table(spark, base_dir), as_of, seed, rounds, save_to=f"{out}/price_model")
    replace_table(run.scores, f"{out}/price_metrics")
    return replace_table(run.output, f"{out}/forecast")


def price_model_evaluation(
    spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED, rounds: int = 100
) -> DataFrame:
    """Held-out scores of the price model: test_rows, mse, rmse, mape, r2."""
    return price_model_run(clean_table(spark, base_dir), DEFAULT_AS_OF, seed, rounds).scores


def price_forecast_keyed_split(
    spark: SparkSession,
    base_dir: str,
    as_of: str = DEFAULT_AS_OF,
    seed: int = DEFAULT_SEED,
    rounds: int = 100,
) -> DataFrame:
    """Price forecast trained on a (year, commodity)-keyed split, with its held-out rmse on every row."""
    run = price_model_run(clean_table(spark, base_dir), as_of, seed, rounds, keyed=True)
    rmse = run.scores.select("rmse").scalar()
    return run.output.withColumn("test_rmse", rmse)


def forecast_backtest_of(
    clean: DataFrame, cutoff: int | None = None, seed: int = DEFAULT_SEED, rounds: int = 100
) -> DataFrame:
    """Scores of a price model that has seen only years before ``cutoff`` on the prices of that year.

    One row per commodity and one named 'All': test_rows, mse, rmse, mape, r2, and naive_rmse, the error of repeating the
    mean price of the commodity's latest earlier year.  Commodities without earlier prices are not tested.
    """
    history = cut_lineage(selection.price_series(clean))
    if cutoff is None:
        cutoff = history.agg(F.max("year")).first()[0]
    past = history.where(F.col("year") < F.lit(cutoff))
    train = cut_lineage(features.price_training_set(past))
    yearly = past.groupBy("commodity", "year").agg(F.avg("amount").alias("_mean"))
    known = yearly.groupBy("commodity").agg(F.max_by("_mean", "year").alias("naive")).join(
        train.select("commodity", "commodity_index").distinct(), "commodity"
    )
    observed = history.where(F.col("year") == F.lit(cutoff)).join(known, "commodity")
    test = features.cyclical_encode(features.expand_to_months(observed))
    if train.isEmpty():
        scored = test.withColumn("prediction", F.lit(None).cast("double"))
    else:
        model = models.boosted_regressor(train, PRICE_FEATURES, "amount", rounds, seed)
        scored = cut_lineage(model.transform(test).drop("features"))
    scores = metrics.regression_metrics(scored, "amount", "prediction", by="commodity")
    naive = metrics.regression_metrics(scored, "amount", "naive", by="commodity")
    return scores.join(naive.select("commodity", F.col("rmse").alias("naive_rmse")), "commodity").select(
        "commodity", F.lit(cutoff).cast("int").alias("test_year"), "test_rows", "mse", "rmse", "mape", "r2", "naive_rmse"
    )


def forecast_backtest(spark: SparkSession, base_dir: str, cutoff: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Honest score of the price forecast: train on the years before ``cutoff`` (default: the last year), test on that year."""
    return forecast_backtest_of(clean_table(spark, base_dir), cutoff, seed)


# ---------------------------------------------------------------- demand model


def demand_training_set_of(clean: DataFrame) -> DataFrame:
    pivot = production_demand_pivot_of(clean)
    index = features.frequency_index(pivot, "commodity", "commodity_index").drop("rows")
    return pivot.join(index, "commodity").select("year", "commodity", "production", "demand", "commodity_index")


def demand_model_run(clean: DataFrame, seed: int = DEFAULT_SEED, trees: int = 100) -> ModelRun:
    """Random-forest demand from year, production and commodity index; held-out pivot rows scored."""
    training = cut_lineage(ranking.keyed_split(demand_training_set_of(clean), ["year", "commodity"], 0.2, seed))
    train = training.where(~F.col("is_test"))
    test = training.where(F.col("is_test"))
    columns = ["year", "commodity", "production", "demand"]
    if train.isEmpty():
        held_out = test.select(*columns, F.lit(None).cast("double").alias("predicted_demand")).limit(0)
    else:
        model = models.forest_regressor(train, DEMAND_FEATURES, "demand", trees, seed)
        held_out = model.transform(test).select(*columns, F.col("prediction").alias("predicted_demand"))
    return ModelRun(held_out, metrics.regression_metrics(held_out, "demand", "predicted_demand"), held_out)


def demand_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pivot rows with a frequency index of the commodity (most pivot rows first)."""
    return demand_training_set_of(clean_table(spark, base_dir))


def demand_model(
    spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED, trees: int = 100, out_dir: str | None = None
) -> DataFrame:
    """Publish held-out pivot rows with predicted demand (table ``demand``) and scores (``demand_metrics``)."""
    out = out_dir or output_root(spark, base_dir)
    run = demand_model_run(clean_table(spark, base_dir), seed, trees)
    published = replace_table(run.output, f"{out}/demand")
    replace_table(metrics.regression_metrics(published, "demand", "predicted_demand"), f"{out}/demand_metrics")
    return published


def demand_model_evaluation(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Held-out scores of the demand model."""
    return demand_model_run(clean_table(spark, base_dir), seed).scores


# ---------------------------------------------------------------- production-level model


def production_level_run(
    clean: DataFrame, seed: int = DEFAULT_SEED, trees: int = 100, rel_err: float = 0.01
) -> ModelRun:
    """Random-forest band classifier from grain group, geography, period and year (not amount)."""
    # Stored, since cuts and bands both read it and would each clean the statistics anew.
    series = keep(selection.production_series(clean))
    banded = bands.production_bands(series, rel_err)
    keyed = ranking.keyed_split(banded, banded.columns, 0.2, seed).withColumn("_label", models.band_index("band"))
    split = cut_lineage(keyed)
    train = split.where(~F.col("is_test"))
    test = split.where(F.col("is_test"))
    columns = ["year", "commodity_group", "geography", "period", "amount", "band"]
    if train.isEmpty():
        held_out = test.select(*columns, F.lit(None).cast("string").alias("predicted_band")).limit(0)
    else:
        model = models.forest_classifier(train, BAND_CATEGORICAL, ["year"], "_label", trees, seed)
        held_out = model.transform(test).select(*columns, models.band_name("prediction").alias("predicted_band"))
    return ModelRun(held_out, metrics.classification_metrics(held_out, "band", "predicted_band"), held_out)


def production_level_model(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Held-out production rows with their predicted band."""
    return production_level_run(clean_table(spark, base_dir), seed).output


def production_level_evaluation(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Accuracy and support-weighted F1 of the band classifier on its held-out rows."""
    return production_level_run(clean_table(spark, base_dir), seed).scores


def band_model_by_grain_of(clean: DataFrame, seed: int = DEFAULT_SEED, trees: int = 100) -> DataFrame:
    """Held-out production rows with their band within one grain group and unit, predicted by that group's own model,
    and the group's accuracy and weighted F1.

    One forest is trained per grain group in ``MAIN_GRAINS``, so the number of models is fixed.
    """
    series = selection.production_series(clean, extra=("unit_id",))
    banded = bands.grouped_bands(series, ["commodity_group", "unit_id"])
    values = ["year", "commodity_group", "geography", "period", "unit_id", "amount"]
    split = cut_lineage(ranking.keyed_split(banded, values, 0.2, seed).withColumn("_label", models.band_index("band")))
    columns = [*values[1:4], "unit_id", "amount", "low_cut", "high_cut", "band", "predicted_band"]
    parts = []
    for group in MAIN_GRAINS:
        rows = split.where(F.col("commodity_group") == group)
        train, test = rows.where(~F.col("is_test")), rows.where(F.col("is_test"))
        if train.isEmpty():
            scored = test.withColumn("predicted_band", F.lit(BAND_LABELS[0]))
        else:
            model = models.forest_classifier(train, ["geography", "period"], ["year"], "_label", trees, seed)
            scored = model.transform(test).withColumn("predicted_band", models.band_name("prediction"))
        held_out = cut_lineage(scored.select("year", *columns))
        scores = metrics.classification_metrics(held_out, "band", "predicted_band").select(F.struct("accuracy", "weighted_f1")).scalar()
        parts.append(held_out.withColumns({"accuracy": scores.getField("accuracy"), "weighted_f1": scores.getField("weighted_f1")}))
    return reduce(DataFrame.unionByName, parts)


def band_model_by_grain(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Production bands within one unit, predicted by one model per grain group, with each group's scores."""
    return band_model_by_grain_of(clean_table(spark, base_dir), seed)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_TRAINING_CTE_SQL = f"""{CLEAN_CTE_SQL},
history AS (
  SELECT year, commodity, amount FROM clean
  WHERE commodity IN ('Oats', 'Corn', 'Barley', 'Sorghum') AND frequency = 'Annual'
    AND geography = 'United States' AND contains(attribute, 'Price')
    AND year IS NOT NULL AND commodity IS NOT NULL AND amount IS NOT NULL
),
codes AS (
  SELECT commodity, CAST(row_number() OVER (ORDER BY commodity) - 1 AS INTEGER) AS commodity_index
  FROM (SELECT DISTINCT commodity FROM history)
),
months AS (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)),
training AS (
  SELECT h.year, m.month, h.commodity, c.commodity_index,
         round(sin(2 * pi() * m.month / 12), 2) + 0.0 AS sin_month,
         round(cos(2 * pi() * m.month / 12), 2) + 0.0 AS cos_month, h.amount
  FROM history h JOIN codes c USING (commodity), months m
)"""
PRICE_TRAINING_SET_SQL = f"WITH {_TRAINING_CTE_SQL} SELECT * FROM training"
FORECAST_GRID_SQL = f"""
WITH {_TRAINING_CTE_SQL}
SELECT 2026 AS year, m.month, c.commodity, c.commodity_index,
       round(sin(2 * pi() * m.month / 12), 2) + 0.0 AS sin_month,
       round(cos(2 * pi() * m.month / 12), 2) + 0.0 AS cos_month
FROM codes c, months m
"""
DEMAND_TRAINING_SET_SQL = f"""
WITH {PIVOT_CTE_SQL},
idx AS (
  SELECT commodity, CAST(row_number() OVER (ORDER BY n DESC, commodity) - 1 AS DOUBLE) AS commodity_index
  FROM (SELECT commodity, count(*) AS n FROM paired GROUP BY 1)
)
SELECT year, commodity, production, demand, commodity_index FROM paired JOIN idx USING (commodity)
"""
