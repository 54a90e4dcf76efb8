"""Exact ranks, quantiles and splits against brute force on small made-up tables."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from grainsilo.operators import ranking


def _values(spark, values, partitions=3):
    return spark.createDataFrame([(v,) for v in values], "x double").repartition(partitions)


def _exact(values, p):
    ordered = sorted(v for v in values if v is not None)
    n = len(ordered)
    for i, v in enumerate(ordered):
        if i + 1 >= p * n - 1e-12:
            return v
    return None


def test_exact_quantiles_match_brute_force(spark):
    rng = random.Random(7)
    values = [float(rng.randint(0, 50)) for _ in range(500)] + [None] * 10 + [7.0] * 300
    df = _values(spark, values)
    probs = [0.0, 0.25, 0.33, 0.5, 0.66, 0.75, 1.0]
    row = ranking.exact_quantiles(df, "x", probs, [f"q{i}" for i in range(len(probs))]).first()
    assert list(row) == [_exact(values, p) for p in probs]


def test_approx_quantiles_rank_error(spark):
    rng = random.Random(3)
    values = [rng.lognormvariate(0, 2) for _ in range(20000)]
    df = _values(spark, values, 8)
    probs = [0.25, 0.33, 0.66, 0.75]
    row = ranking.approx_quantiles(df, "x", probs, ["a", "b", "c", "d"], 0.01).first()
    ordered = np.sort(values)
    n = len(values)
    for p, q in zip(probs, row):
        lo = np.searchsorted(ordered, q, "left") + 1
        hi = np.searchsorted(ordered, q, "right")
        assert q in set(values)
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_exact_size_split_counts_and_stability(spark):
    rows = [(i % 7, f"k{i % 5}") for i in range(301)] + [(99, "hot")] * 400
    df = spark.createDataFrame(rows, "a int, b string")
    n = len(rows)
    split = ranking.exact_size_split(df, 0.2, 42)
    assert split.count() == n
    assert split.where("is_test").count() == math.ceil(0.2 * n)
    per_side = sorted(split.groupBy("a", "b", "is_test").count().collect())
    again = sorted(ranking.exact_size_split(df.repartition(5), 0.2, 42).groupBy("a", "b", "is_test").count().collect())
    assert per_side == again


def test_keyed_split_shares_side_and_ignores_partitioning(spark):
    df = spark.range(2000).select((F.col("id") % 97).alias("k"), F.col("id"))
    one = ranking.keyed_split(df, ["k"], 0.2, 42)
    sides = one.groupBy("k").agg(F.countDistinct("is_test").alias("n")).where("n > 1").count()
    assert sides == 0
    a = sorted(tuple(r) for r in one.collect())
    b = sorted(tuple(r) for r in ranking.keyed_split(df.repartition(7), ["k"], 0.2, 42).collect())
    assert a == b
    keys = one.where("is_test").select("k").distinct().count()
    m = 97
    assert abs(keys - 0.2 * m) <= 3 * math.sqrt(0.16 * m) + 1


def test_dominance_counts_match_brute_force(spark):
    rng = random.Random(11)
    rows = [(f"f{i:04d}", rng.randint(0, 40)) for i in range(150)]
    df = spark.createDataFrame(rows, "name string, t int")
    got = {r["name"]: r["count"] for r in ranking.dominance_counts(df, "name", "name", "t").collect()}
    expected = {f: sum(1 for g, u in rows if g > f and u < t) for f, t in rows}
    assert got == expected
