"""Exact and approximate vector search against brute force."""

from __future__ import annotations

import math

import numpy as np

from grainsilo.llm import exact_search, graph_search, vectors
from grainsilo.sources.tables import read_table


def plain(rows, every, k, score):
    out = {}
    for i, v in rows:
        if i % every == 0:
            found = sorted((-score(v, w), j) for j, w in rows if j != i)[:k]
            out[i] = [(j, -s) for s, j in found]
    return out


def grouped(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def usable(table):
    return [(r.vec_id, np.array(r.embedding, float)) for r in table.collect() if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)]


def test_exact_products(spark, medium, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_QUERIES", 4)
    table = read_table(spark, medium, "embeddings")
    whole = [(i, np.floor(256 * v).astype(int)) for i, v in usable(table)]
    for cells in (256, 8):
        monkeypatch.setattr(exact_search, "CELLS", cells)
        assert grouped(exact_search.largest_products(table).collect()) == plain(whole, 50, 5, lambda a, b: int(a @ b))


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (50, [0.0, 0.0]), (100, None), (1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [float("nan"), 1.0]), (4, [None, 1.0]), (5, []), (6, [1.0, 1.0]), (7, [1.0]), (None, [1.0, 0.0])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, rank string")
    exact = grouped(exact_search.largest_products(table).collect())
    assert exact == {0: [(2, 131072), (1, 65536), (6, 65536), (50, 0)], 50: [(0, 0), (1, 0), (2, 0), (6, 0)]}
    near = grouped(graph_search.nearest_neighbours(table).collect())
    assert list(near) == [0] and [i for i, _ in near[0]] == [1, 2, 6]
    far = spark.createDataFrame([(0, [1e200, 0.0]), (1, [1e-200, 1e-200]), (2, [3.0, 0.0])], "vec_id long, embedding array<double>")
    assert [(i, round(s, 9)) for i, s in grouped(graph_search.nearest_neighbours(far).collect())[0]] == [(2, 1), (1, 0.707106781)]
    assert exact_search.largest_products(table.limit(0)).count() == graph_search.nearest_neighbours(table.limit(0)).count() == 0


def test_graph_recall(spark):
    table = read_table(spark, __import__("os").environ["TEST_DATA_DIR"] + "/sf0.1", "embeddings")
    rows = usable(table)
    rows += [(100_000 + i, rows[0][1]) for i in range(300)]
    more = spark.createDataFrame([(i, v.tolist()) for i, v in rows], "vec_id long, embedding array<double>")
    want = plain(rows, 50, 5, lambda a, b: float(a @ b / np.linalg.norm(a) / np.linalg.norm(b)))
    got = grouped(graph_search.nearest_neighbours(more).collect())
    hits = [round(s, 9) >= round(want[i][4][1], 9) for i, found in got.items() for _, s in found]
    assert got.keys() == want.keys() and sum(hits) >= 0.95 * 5 * len(want)
    assert all(len(found) == 5 for found in got.values())
