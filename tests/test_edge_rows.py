"""Cleaning, fences, selections, pivot and bands on hand-written rows with known answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from grainsilo.operators import bands, cleaning, quality, selection
from grainsilo.plans.analysis import production_demand_pivot_of
from grainsilo.plans.balances import normalised_statistics
from tests.helpers import observation_rows


def test_clean_merges_padding_and_drops_incomplete(spark):
    clean = cleaning.clean_observations(observation_rows(spark))
    assert clean.count() == 14
    assert dict(clean.dtypes)["amount"] == "double"


def test_clean_rows_of_some_columns_are_those_of_the_clean_table(spark):
    """A row incomplete in a column that is left out is dropped all the same, and only the columns asked for move."""
    rows, columns = observation_rows(spark), ["commodity", "year", "amount"]
    some = cleaning.clean_observations(rows, columns)
    expected = cleaning.clean_observations(rows).select(columns).distinct()
    assert some.columns == columns and dict(some.dtypes)["amount"] == "double"
    assert sorted(map(tuple, some.collect())) == sorted(map(tuple, expected.collect()))
    assert some.where("amount = 7").count() == 0
    assert cleaning.clean_observations(rows.limit(0), columns).count() == 0
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "geography" not in plan.rpartition("Exchange")[2].partition("\n")[0]


def test_normalised_statistics_move_no_texts(spark, small):
    plan = normalised_statistics(spark, small)._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert moved and not [line for line in moved if "commodity_group" in line]


def test_exact_fences_and_outliers(spark):
    clean = cleaning.clean_observations(observation_rows(spark))
    fences = quality.iqr_fences(clean, "amount", 1.5, 0.0).first()
    assert (fences.q1, fences.q3, fences.lower_fence, fences.upper_fence) == (5.0, 70.0, -92.5, 167.5)
    outliers = quality.iqr_outliers(clean, "amount", 1.5, 0.0)
    assert [r.amount for r in outliers.collect()] == [5000.0]
    inliers = quality.iqr_outliers(clean, "amount", 1.5, 0.0, keep="inliers")
    assert inliers.count() + outliers.count() == clean.count()


def test_price_series_and_pivot(spark):
    clean = cleaning.clean_observations(observation_rows(spark))
    assert [tuple(r) for r in selection.price_series(clean).collect()] == [(2000, "Corn", 2.0)]
    pivot = production_demand_pivot_of(clean).collect()
    assert [tuple(r) for r in pivot] == [(2000, "Corn", 5091.0, 35.0)]


def test_production_series_and_exact_bands(spark):
    clean = cleaning.clean_observations(observation_rows(spark))
    series = selection.production_series(clean)
    assert series.count() == 6
    cuts = bands.band_cuts(series, rel_err=0.0).first()
    assert (cuts.low_cut, cuts.high_cut) == (20.0, 50.0)
    banded = bands.production_bands(series, rel_err=0.0)
    by_group = {
        (r.commodity_group, r.band)
        for r in banded.select("commodity_group", "band").distinct().collect()
    }
    assert by_group == {("Oats", "Low"), ("Barley", "Medium"), ("Corn", "High")}
    summary = bands.band_summary(banded)
    assert summary.agg(F.sum("low_count")).first()[0] == 2


def test_empty_input_gives_null_cuts_and_no_trend_rows(spark):
    clean = cleaning.clean_observations(observation_rows(spark)).where(F.lit(False))
    series = selection.production_series(clean)
    for rel_err in (0.0, 0.01):
        cuts = bands.band_cuts(series, rel_err=rel_err).collect()
        assert len(cuts) == 1 and cuts[0].low_cut is None and cuts[0].high_cut is None
        assert bands.band_summary(bands.production_bands(series, rel_err)).count() == 0


def test_incomplete_rows_of_renamed_columns_are_cheap_to_plan(spark, tmp_path):
    """What the optimizer knows of the rows grows with the columns, not with the sets of columns."""
    names = [f"c{i}" for i in range(10)]
    spark.createDataFrame([(1.0,) * 10, (float("nan"),) * 10, (None,) * 10], ", ".join(f"{c} double" for c in names)).write.parquet(f"{tmp_path}/rows")
    complete = cleaning.drop_rows_with_nulls(spark.read.parquet(f"{tmp_path}/rows").toDF(*[f"new_{c}" for c in names]))
    assert complete.count() == 1
    assert complete._jdf.queryExecution().optimizedPlan().validConstraints().size() < 100


def _before_shuffle(df) -> str:
    """The part of the plan that runs in the tasks of the scan."""
    return df._jdf.queryExecution().executedPlan().toString().rpartition("Exchange")[2]


def test_rows_are_compared_after_they_moved(spark):
    """No task of the scan holds the rows that it reads."""
    rows = spark.range(100).selectExpr("id % 7 a", "cast(id % 7 as string) b")
    assert "Aggregate" not in _before_shuffle(cleaning.drop_duplicate_rows(rows))
    assert cleaning.drop_duplicate_rows(rows).count() == 7


def test_more_rows_are_compared_in_more_tasks(spark):
    """With one partition set for shuffles, a task still compares a bounded number of rows."""
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        kept = cleaning.drop_duplicate_rows(spark.range(600_000).selectExpr("id % 500000 a"))
        sizes = [r["count"] for r in kept.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert sum(sizes) == 500_000 and max(sizes) < 250_000


def test_repeats_are_counted_after_rows_moved(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a "), (2, None)], "commodity_id int, text string")
    report = quality.duplicate_row_report(rows)
    assert "Aggregate" not in _before_shuffle(report)
    assert sorted(map(tuple, report.collect())) == [(1, 3, 1, 1), (2, 1, 0, 0)]


def test_outliers_compute_their_rows_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(i):
        seen.add(1)
        return float(i)

    rows = spark.range(20).select(counted.asNondeterministic()("id").alias("amount"))
    assert quality.iqr_outliers(rows, keep="inliers").count() == 20
    assert seen.value == 20
