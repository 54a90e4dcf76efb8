"""Whitened vectors against numpy."""

from __future__ import annotations

import numpy as np
import pytest

from grainsilo.llm import whitening
from grainsilo.sources.tables import read_table


def plain(rows, components=4):
    """{id: [(deviation, whitened, explained)]} for rows (id, vector)."""
    whole = {i: np.floor(256 * np.array(v, float)).astype(int) for i, v in rows}
    fit = np.unique(list(whole.values()), axis=0)
    variance, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    top = np.argsort(-variance)[:components]
    n, sums = len(fit), fit.sum(axis=0)
    return {
        i: [(sum(int(d) ** 2 for d in n * x - sums), float((x - sums / n) @ directions[:, c] / variance[c] ** 0.5), variance[c] / variance.sum()) for c in top]
        for i, x in whole.items()
    }


def test_against_numpy(spark, medium, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 64)
    monkeypatch.setattr(whitening, "BLOCKS_A_TASK", 2)
    table = read_table(spark, medium, "embeddings").select("vec_id", "embedding")
    again = table.where("vec_id < 50").selectExpr("vec_id + 100000 as vec_id", "embedding")
    rows = table.union(again).collect()
    different = len({tuple(r.embedding) for r in rows})
    want = plain([(r.vec_id, r.embedding) for r in rows])
    found = whitening.whiten(table.union(again)).collect()
    assert len(found) == 4 * len(rows) == 4 * len(want)
    signs = {r.component: np.sign(r.whitened * want[r.vec_id][r.component - 1][1]) for r in found}
    for r in found:
        deviation, whitened, explained = want[r.vec_id][r.component - 1]
        assert r.deviation == deviation and r.n == different < len(rows)
        assert r.whitened == pytest.approx(signs[r.component] * whitened, abs=1e-9) and r.explained == pytest.approx(explained, rel=1e-9)
        assert r.identity_error < 1e-9


def test_odd_rows(spark):
    rows = [(1, [0.0, 1.0]), (2, [1.0, 1.0]), (2, [1.0, 1.0]), (3, [float("nan"), 1.0]), (4, None), (5, [None, 1.0]), (6, []), (7, [1.0]), (None, [0.5, 1.0])]
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], "vec_id long, embedding array<double>, component int, n int")
    found = whitening.whiten(table).collect()
    # The second dimension has no variance; the first has 0, 256 and 128.
    size = (3 / 2) ** 0.5
    assert sorted((r.vec_id or 0, r.component, r.n, int(r.deviation), round(abs(r.whitened), 9), r.explained) for r in found) == [
        (0, 1, 3, 0, 0, 1), (1, 1, 3, 384**2, round(size, 9), 1), (2, 1, 3, 384**2, round(size, 9), 1), (2, 1, 3, 384**2, round(size, 9), 1)
    ]
    assert whitening.whiten(table.limit(0)).count() == whitening.whiten(table.where("vec_id = 2")).count() == 0
