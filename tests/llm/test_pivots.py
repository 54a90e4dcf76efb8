"""Near-duplicate vectors against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from grainsilo.llm import pivots


def plain(rows, least=0.98):
    """{id: (links, component)} by comparing all rows (id, vector, label)."""
    x = np.array([v for _, v, _ in rows])
    x = x / np.linalg.norm(x, axis=1)[:, None]
    labels = np.array([l for _, _, l in rows])
    near = (x @ x.T >= least) & (labels[:, None] == labels)
    ids = np.array([i for i, _, _ in rows])
    part, before = ids.copy(), None
    while before is None or (part != before).any():
        before, part = part, np.where(near, part, part.max()).min(axis=1)
    return {i: (n - 1, c) for i, n, c in zip(ids.tolist(), near.sum(axis=1).tolist(), part.tolist())}


def made(seed, singles, cluster, width=32):
    """Made-up vectors: random ones, near copies of one of them and exact copies."""
    random = np.random.default_rng(seed)
    x = random.normal(size=(singles, width))
    near = x[0] + random.normal(size=(cluster, width)) * 0.12
    x = np.concatenate([x, near, x[:20], 3 * x[20:25]])
    return [(i + 1, v.tolist(), int(i % 7 == 3)) for i, v in enumerate(x)]


@pytest.mark.parametrize("block", [4096, 40, 4])
def test_against_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(pivots, "BLOCK", block)
    rows = made(block, 400, 200)
    found = pivots.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    want = plain(rows)
    assert len(found) == len(rows) and all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert max(n for n, _ in want.values()) > 100
    assert sum(r.n_links for r in found) >= 0.99 * sum(n for n, _ in want.values())
    assert all(r.n_links <= want[r.vec_id][0] for r in found)
    assert np.mean([r.component_id == want[r.vec_id][1] for r in found]) >= 0.99


def test_odd_rows(spark):
    rows = [
        (5, [1.0, 0.0], "a"), (3, [2.0, 0.0], "a"), (4, [1.0, 0.0], "b"), (9, [1.0, 0.0], None), (8, None, "a"), (7, [0.0, 0.0], "a"), (6, [None, 1.0], "a"),
        (2, [float("inf"), 1.0], "a"), (1, [], "a"), (10, [1.0], "a"), (11, [1e200, 1e199], "a"), (12, [1.0, 0.0], "a"), (12, [1.0, 0.0], "a"), (None, [1.0, 0.0], "a"),
    ]
    table = spark.createDataFrame([(*r, 0, 0) for r in rows], "vec_id long, embedding array<double>, label string, block int, id int")
    found = sorted(((r.vec_id or 0, r.n_links, r.component_id) for r in pivots.near_duplicate_vectors(table).collect()))
    linked = {3, 5, 11, 12}
    want = [(0, 0, None), *((i, 4, 3) if i in linked else (i, 0, i) for i in [*range(1, 13), 12])]
    assert found == sorted(want, key=lambda r: r[:2])
    assert pivots.near_duplicate_vectors(table.limit(0)).count() == 0
