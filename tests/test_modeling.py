"""Forecasts, back-tests and band models hold their promises; quantile ranks are within their bound."""

from __future__ import annotations

import bisect
import math
from collections import Counter

from pyspark.sql import functions as F

from grainsilo.operators import cleaning, models, quality, selection
from grainsilo.plans import modeling, publish
from grainsilo.plans.cleaning import clean_table
from grainsilo.sources import published_table
from tests.helpers import observation_rows


def test_price_forecast_rows(spark, small):
    run = modeling.price_model_run(clean_table(spark, small), rounds=2)
    rows = run.output.collect()
    assert rows and len(rows) == 12 * len({r.commodity for r in rows}) and all(r.predicted_price is not None for r in rows)
    nothing = modeling.price_model_run(clean_table(spark, small).limit(0), rounds=2)
    assert nothing.output.columns == run.output.columns and nothing.output.count() == 0


def test_quantile_ranks(spark, medium, odd):
    for base in (medium, odd):
        clean = clean_table(spark, base).where("amount is not null")
        amounts = {}
        for r in clean.select("attribute", "unit", "amount").collect():
            amounts.setdefault((r.attribute, r.unit), []).append(r.amount)
        for r in quality.grouped_quantiles(clean, ["attribute", "unit"]).collect():
            values = sorted(amounts[r.attribute, r.unit])
            for p, value in ((0.5, r.median), (0.9, r.p90)):
                low, high = bisect.bisect_left(values, value), bisect.bisect_right(values, value)
                assert low - 1 <= (p + 0.01) * len(values) and high + 1 >= (p - 0.01) * len(values)


def test_backtest(spark, small):
    clean = clean_table(spark, small)
    rows = {r.commodity: r for r in modeling.forecast_backtest_of(clean, rounds=2).collect()}
    total = rows.pop("All")
    assert rows and total.test_rows == sum(r.test_rows for r in rows.values())
    assert math.isclose(total.mse * total.test_rows, sum(r.mse * r.test_rows for r in rows.values()))
    assert all(math.isclose(r.rmse**2, r.mse) for r in rows.values())
    history = selection.price_series(clean).collect()
    for name, r in rows.items():
        assert r.test_year == max(h.year for h in history)
        earlier = [h for h in history if h.commodity == name and h.year < r.test_year]
        last = [h.amount for h in earlier if h.year == max(e.year for e in earlier)]
        now = [h.amount for h in history if h.commodity == name and h.year == r.test_year]
        naive = math.sqrt(sum((x - sum(last) / len(last)) ** 2 for x in now) / len(now))
        assert r.test_rows == 12 * len(now) and math.isclose(r.naive_rmse, naive, abs_tol=1e-9)
    assert modeling.forecast_backtest_of(clean.limit(0), rounds=2).count() == 0
    assert modeling.forecast_backtest_of(clean, cutoff=1, rounds=2).count() == 0


def _beats_most_frequent(rows) -> bool:
    hits = sum(r.band == r.predicted_band for r in rows)
    return hits > Counter(r.band for r in rows).most_common(1)[0][1]


def test_band_model(spark, medium):
    run = modeling.production_level_run(clean_table(spark, medium), trees=20)
    rows, scores = run.output.collect(), run.scores.first()
    assert _beats_most_frequent(rows) and scores.test_rows == len(rows)
    assert math.isclose(scores.accuracy, sum(r.band == r.predicted_band for r in rows) / len(rows))


def test_band_model_by_grain(spark, medium):
    rows = modeling.band_model_by_grain_of(clean_table(spark, medium), trees=20).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.commodity_group, []).append(r)
        assert r.band == ("Low" if r.amount <= r.low_cut else "Medium" if r.amount <= r.high_cut else "High")
        assert r.predicted_band in ("Low", "Medium", "High")
    most = sum(Counter(r.band for r in g).most_common(1)[0][1] for g in groups.values())
    assert sum(r.band == r.predicted_band for r in rows) > most
    for g in groups.values():
        assert {r.accuracy for r in g} == {sum(r.band == r.predicted_band for r in g) / len(g)}


def test_classifier_takes_more_values_than_rows_and_one_class(spark):
    rows = spark.createDataFrame([(f"place {i}", 2000 + i, 0.0) for i in range(150)], "place string, year int, y double")
    for n in (1, 2, 60, 140):
        model = models.forest_classifier(rows.limit(n), ["place"], ["year"], "y", trees=2)
        assert {r.prediction for r in model.transform(rows).collect()} == {0.0}


def test_demand_model(spark, medium):
    clean = clean_table(spark, medium)
    demand = [r.demand for r in modeling.demand_training_set_of(clean).collect()]
    run = modeling.demand_model_run(clean, trees=5)
    rows = run.output.collect()
    assert 0 < len(rows) < len(demand) and run.scores.first().test_rows == len(rows)
    assert all(min(demand) <= r.predicted_demand <= max(demand) for r in rows)


def test_publishing_again_keeps_earlier_results(spark, small, tmp_path):
    out = str(tmp_path)
    first = {r.table_name: r.row_count for r in publish.publish_all(spark, small, out_dir=out, price_rounds=1, trees=2).collect()}
    earlier = published_table(spark, f"{out}/trends")
    again = publish.publish_all(spark, small, out_dir=out, price_rounds=1, trees=2)
    assert {r.table_name: r.row_count for r in again.collect()} == first
    now = published_table(spark, f"{out}/trends")
    assert earlier.inputFiles() != now.inputFiles() and earlier.count() == now.count() == first["trends"]
    assert published_table(spark, f"{out}/nothing") is None


def test_band_model_computes_its_rows_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(amount):
        seen.add(1)
        return amount

    rows = cleaning.clean_observations(observation_rows(spark)).where("attribute = 'Production' and geography = 'United States'").localCheckpoint()
    modeling.production_level_run(rows.withColumn("amount", counted.asNondeterministic()("amount")), trees=2).scores.collect()
    assert seen.value == rows.count()


def test_many_training_rows_in_one_partition_are_spread(spark, monkeypatch):
    monkeypatch.setattr(models, "ROWS_PER_TRAINING_PARTITION", 10)
    for partitions in (1, 20):
        rows = models.training_partitions(spark.range(0, 95, 1, partitions))
        assert rows.rdd.getNumPartitions() == 10 and rows.count() == 95


def test_boosting_reads_equal_features_once(spark, monkeypatch):
    """Repeats of a combination of features weigh as much as they are many, but are not read again each round."""
    rows = [(float(x), 10.0 * x * x + i % 3) for x in range(6) for i in range(3 * (x + 1))]
    table, seen = spark.createDataFrame(rows, "x double, y double"), []
    spread = models.training_partitions
    monkeypatch.setattr(models, "training_partitions", lambda train: seen.append(train.count()) or spread(train))
    stump = models.boosted_regressor(table, ["x"], "y", rounds=1)
    means = {x: sum(y for v, y in rows if v == x) / (3 * (x + 1)) for x in range(6)}
    assert seen == [6] and all(math.isclose(r.prediction, means[r.x]) for r in stump.transform(table).collect())
    # A leaf over several combinations holds the mean of all their rows.
    same = models.boosted_regressor(table.withColumn("x", F.lit(1.0)), ["x"], "y", rounds=1)
    assert math.isclose(same.transform(table.withColumn("x", F.lit(1.0))).first().prediction, sum(y for _, y in rows) / len(rows))


def test_forest_computes_its_rows_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(year):
        seen.add(1)
        return year

    rows = spark.createDataFrame([(f"place {i % 7}", 2000.0 + i, float(i % 2)) for i in range(60)], "place string, year double, y double")
    models.forest_classifier(rows.withColumn("year", counted("year")), ["place"], ["year"], "y", trees=2)
    assert seen.value == 60


def test_forest_reads_equal_rows_in_few_parts(spark, monkeypatch):
    """All rows count, but training does not grow with rows of equal features and label."""
    table, read = spark.range(3000).selectExpr("concat('place ', id % 3) place", "2000D year", "double(id % 10 = 0) y"), []
    cut = models.cut_lineage
    monkeypatch.setattr(models, "cut_lineage", lambda rows: read.append(cut(rows)) or read[-1])
    model = models.forest_classifier(table, ["place"], ["year"], "y", trees=5)
    [rows] = read
    assert rows.count() == 6 * models.DRAWS and math.isclose(rows.agg(F.sum("_weight")).first()[0], 3000)
    assert rows.schema["y"].metadata["ml_attr"]["vals"] and rows.schema["place_category"].metadata["ml_attr"]["type"] == "nominal"
    # A leaf holds the share of each label among all rows, not among the combinations.
    assert all(0.8 < r.probability[0] < 0.97 for r in model.transform(table.limit(3)).collect())
