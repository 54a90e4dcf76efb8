"""Column functions, label codes and model scores on small vectors."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.sql import functions as F

from grainsilo.functions.calendar import cyclical, month_from_name
from grainsilo.functions.text import parse_decimal, trim_spaces
from grainsilo.operators import features, metrics

SINES = [0.5, 0.87, 1.0, 0.87, 0.5, 0.0, -0.5, -0.87, -1.0, -0.87, -0.5, 0.0]
COSINES = [0.87, 0.5, 0.0, -0.5, -0.87, -1.0, -0.87, -0.5, 0.0, 0.5, 0.87, 1.0]


def test_parse_decimal(spark):
    texts = ["1.5", " 2 ", "-3e2", "+.5", "7.", "n/a", "(D)", "(NA)", "", "1,000", None, "\t4\n", "1e", "NaN"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_decimal("s")).collect()]
    assert got == [1.5, 2.0, -300.0, 0.5, 7.0, None, None, None, None, None, None, 4.0, None, None]


def test_trim_only_spaces(spark):
    df = spark.createDataFrame([("  a b\t ",), ("\t c ",)], "s string")
    assert [r[0] for r in df.select(trim_spaces("s")).collect()] == ["a b\t", "\t c"]


def test_cyclical_months(spark):
    df = spark.range(1, 13).select(F.col("id").cast("int").alias("m"))
    rows = df.select(cyclical("m", "sin"), cyclical("m", "cos")).collect()
    assert [r[0] for r in rows] == SINES
    assert [r[1] for r in rows] == COSINES
    assert all(str(v) != "-0.0" for r in rows for v in r)


def test_month_names(spark):
    df = spark.createDataFrame([("Jan",), ("Dec",), ("jan",), ("Year",), (None,)], "p string")
    assert [r[0] for r in df.select(month_from_name("p")).collect()] == [1, 12, None, None, None]


def test_label_codes(spark):
    df = spark.createDataFrame([("z",), ("z",), ("b",), ("a",), (None,)], "c string")
    freq = {r["c"]: r["index"] for r in features.frequency_index(df, "c").collect()}
    assert freq == {"z": 0.0, "a": 1.0, "b": 2.0}
    alpha = {r.c: r.code for r in features.alphabetical_codes(df, "c").collect()}
    assert alpha == {"a": 0, "b": 1, "z": 2}


def test_regression_metrics_vector(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (4.0, 3.0), (5.0, 5.0)], "y double, p double")
    m = metrics.regression_metrics(df, "y", "p").first()
    assert m.test_rows == 4
    assert m.mse == pytest.approx(0.5)
    assert m.rmse == pytest.approx(0.7071, abs=1e-4)
    assert m.mape == pytest.approx(31.25)
    assert m.r2 == pytest.approx(0.8)
    ev = RegressionEvaluator(labelCol="y", predictionCol="p")
    assert m.r2 == pytest.approx(ev.setMetricName("r2").evaluate(df))
    assert m.rmse == pytest.approx(ev.setMetricName("rmse").evaluate(df))


def test_regression_metrics_constant_labels(spark):
    df = spark.createDataFrame([(3.0, 2.0), (3.0, 4.0)], "y double, p double")
    assert metrics.regression_metrics(df, "y", "p").first().r2 is None


def test_classification_metrics_vector(spark):
    pairs = [(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 1.0), (2.0, 1.0)]
    df = spark.createDataFrame(pairs, "y double, p double")
    m = metrics.classification_metrics(df, "y", "p").first()
    assert m.test_rows == 6
    assert m.accuracy == pytest.approx(0.6667, abs=1e-4)
    assert m.weighted_f1 == pytest.approx(0.6222, abs=1e-4)
    ev = MulticlassClassificationEvaluator(labelCol="y", predictionCol="p", metricName="f1")
    assert m.weighted_f1 == pytest.approx(ev.evaluate(df))
