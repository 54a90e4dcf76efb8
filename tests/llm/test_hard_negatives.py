"""Hard negatives against brute force, and exact products of large components."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from grainsilo.llm import hard_negatives as mined
from grainsilo.llm import vectors
from grainsilo.sources.tables import read_table


def plain(rows, every=100, k=5):
    """(anchor, positive, rank, negative, scores) by comparing all rows; ``rows`` are (id, whole-number vector, label)."""
    out = set()
    for i, v, label in rows:
        if i % every:
            continue
        scored = sorted((-int(v @ w), j, other) for j, w, other in rows if j != i)
        for p, positive, _ in [x for x in scored if x[2] == label][:k]:
            fits = [(j, -n) for n, j, other in scored if other != label and -80 * p <= -100 * n <= -100 * p]
            out |= {(i, positive, rank, j, -p, n) for rank, (j, n) in enumerate(fits[:k], 1)}
    return out


def test_against_all_pairs(spark, medium, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_QUERIES", 2)
    monkeypatch.setattr(mined, "SHARD_ROWS", 150)
    table = read_table(spark, medium, "embeddings").withColumn("label", F.col("label") % 3)
    rows = [(r.vec_id, np.floor(256 * np.array(r.embedding, float)).astype(int), r.label) for r in table.collect()]
    want = plain(rows)
    assert len(want) > 50
    assert {tuple(r) for r in mined.hard_negatives(table).collect()} == want


def test_odd_rows(spark):
    rows = [
        (0, [1.0, 0.0], "a"), (1, [0.5, 0.0], "a"), (1, [0.5, 0.0], "a"), (2, [0.5, 0.0], "b"), (3, [0.45, 9.0], "b"), (4, [0.3, 0.0], "b"),
        (5, [0.5, 0.0], None), (6, None, "b"), (7, [float("nan"), 0.0], "b"), (8, [0.5, None], "b"), (9, [], "b"), (10, [0.5], "b"), (None, [0.5, 0.0], "b"),
        (100, [0.0, 0.0], "c"),
    ]
    table = spark.createDataFrame([(i, v, l, 7) for i, v, l in rows], "vec_id long, embedding array<double>, label string, rank int")
    found = {tuple(r) for r in mined.hard_negatives(table).collect()}
    assert found == {(0, 1, 1, 2, 32768, 32768), (0, 1, 2, 3, 32768, 29440)}
    assert mined.hard_negatives(table.limit(0)).count() == 0


@pytest.mark.parametrize("largest, width", [(1, 3), (300, 64), (40_000, 200), (10**8, 70)])
def test_products_are_exact(largest, width):
    random = np.random.default_rng(0)
    rows, queries = (random.integers(-largest, largest + 1, (n, width)) for n in (50, 9))
    rows[0], queries[0] = largest, -largest
    assert (mined.ResidueProducts(rows)(queries) == queries @ rows.T).all()


def test_products_beyond_64_bits_are_refused():
    with pytest.raises(OverflowError):
        mined.ResidueProducts(np.full((1, 2), 2**31))(np.full((1, 2), 2**31))
