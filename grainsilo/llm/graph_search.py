"""Approximate nearest neighbours by a robust-pruned directed graph in each shard.

A graph starts with random edges.  For each vector a greedy search on the graph proposes neighbours; relaxed pruning
keeps a near one only if no kept neighbour is clearly nearer to it, so edges point in diverse directions.  A query
is a beam search from the most central vector.  Searches of many vectors advance together.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainsilo.llm.vectors import finite, in_range, search, top
from grainsilo.sources.tables import read_table

DEGREE = 24
BEAM = 64
RELAXED = 1.2
BATCH = 512


def beam_search(points: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, beam: int) -> np.ndarray:
    """Numbers of up to ``beam`` points near each query, nearest first; -1 where fewer were met."""
    n = len(queries)
    line = np.arange(n)
    near = np.full((n, beam), -1)
    close = np.full((n, beam), -np.inf, np.float32)
    near[:, 0], close[:, 0] = start, queries @ points[start]
    open_ = near >= 0
    seen = np.zeros((n, len(points) + 1), bool)  # the last column stands for a missing edge
    seen[:, start] = seen[:, -1] = True
    while True:
        going = np.flatnonzero(open_.any(axis=1))
        if not len(going):
            return near
        place = open_[going].argmax(axis=1)
        open_[going, place] = False
        next_ = edges[near[going, place]]
        fresh = ~seen[going[:, None], next_]
        seen[going[:, None], next_] = True
        score = np.where(fresh, np.einsum("ijk,ik->ij", points[next_], queries[going]), -np.inf).astype(np.float32)
        both = np.concatenate([close[going], score], axis=1)
        order = np.argsort(-both, axis=1, kind="stable")[:, :beam]
        rows = line[: len(going), None]
        close[going] = both[rows, order]
        near[going] = np.where(np.isfinite(close[going]), np.concatenate([near[going], next_], axis=1)[rows, order], -1)
        open_[going] = np.concatenate([open_[going], fresh], axis=1)[rows, order] & (near[going] >= 0)


def prune(points: np.ndarray, owners: np.ndarray, proposed: np.ndarray, degree: int, relaxed: float) -> np.ndarray:
    """Up to ``degree`` diverse neighbours for each owner from its row of ``proposed`` (-1: none)."""
    rows = np.arange(len(owners))
    proposed = np.sort(np.where(proposed == owners[:, None], -1, proposed), axis=1)
    proposed[:, 1:][proposed[:, 1:] == proposed[:, :-1]] = -1
    cloud = points[proposed]
    far = np.where(proposed >= 0, 1 - np.einsum("ijk,ik->ij", cloud, points[owners]), np.inf)
    out = np.full((len(owners), degree), -1)
    for i in range(degree):
        pick = far.argmin(axis=1)
        good = np.isfinite(far[rows, pick])
        if not good.any():
            break
        out[good, i] = proposed[rows, pick][good]
        between = 1 - np.einsum("ijk,ik->ij", cloud, cloud[rows, pick])
        far[(relaxed * between <= far) & good[:, None]] = np.inf
        far[rows, pick] = np.inf
    return out


def build(points: np.ndarray, degree: int = DEGREE, beam: int = BEAM, relaxed: float = RELAXED) -> tuple[np.ndarray, int]:
    """Edges (a row of neighbours per point, -1: none) and the point where searches start."""
    n = len(points)
    random = np.random.default_rng(0)
    edges = random.integers(0, n, (n, degree))
    start = int((points @ points.mean(axis=0)).argmax())
    order = random.permutation(n)
    for first in range(0, n, BATCH):
        owners = order[first : first + BATCH]
        met = beam_search(points, edges, start, points[owners], beam)
        edges[owners] = prune(points, owners, np.concatenate([met, edges[owners]], axis=1), degree, relaxed)
        source, target = np.repeat(owners, degree), edges[owners].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by = np.argsort(target, kind="stable")
        source, target = source[by], target[by]
        ends, begins, counts = np.unique(target, return_index=True, return_counts=True)
        back = np.full((len(ends), counts.max(initial=0)), -1)
        back[np.repeat(np.arange(len(ends)), counts), np.arange(len(target)) - np.repeat(begins, counts)] = source
        for part in range(0, len(ends), BATCH):
            own = ends[part : part + BATCH]
            edges[own] = prune(points, own, np.concatenate([edges[own], back[part : part + BATCH]], axis=1), degree, relaxed)
    return edges, start


def nearest(k: int, beam: int = BEAM):
    """Search function over one shard: the k largest cosines that beam search finds."""

    def prepare(ids, rows):
        # Equal vectors share a point; of each, only the k + 1 smallest ids can be among a query's k nearest.
        order = np.argsort(ids, kind="stable")
        ids, rows = ids[order], in_range(rows[order])
        _, first, same = np.unique(rows, axis=0, return_index=True, return_inverse=True)
        same = same.ravel()
        members = np.split(np.argsort(same, kind="stable"), np.cumsum(np.bincount(same))[:-1])
        sizes = np.linalg.norm(rows, axis=1)
        points = (rows[first] / sizes[first, None]).astype(np.float32)
        return partial(best, ids, rows, sizes, members, points, *build(points))

    def best(ids, rows, sizes, members, points, edges, start, query_ids, queries):
        found, queries = [], in_range(queries)
        for at in range(0, len(queries), BATCH):
            block = queries[at : at + BATCH] / np.linalg.norm(queries[at : at + BATCH], axis=1)[:, None]
            for own, query, met in zip(query_ids[at : at + BATCH], queries[at : at + BATCH], beam_search(points, edges, start, block.astype(np.float32), beam)):
                near = np.concatenate([members[p][: k + 1] for p in met[met >= 0]])
                near = near[ids[near] != own]
                scores = (rows[near] * query).sum(axis=1) / (sizes[near] * np.linalg.norm(query))
                kept = top(ids[near], scores, k)
                found.append((np.full(len(kept), own), ids[near][kept], scores[kept]))
        return tuple(np.concatenate(x) for x in zip(*found))

    return prepare


def nearest_neighbours(vectors: DataFrame, k: int = 5, every: int = 50, beam: int = BEAM, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows of largest cosine found for each query; every row is indexed.

    Queries are the rows whose id ``every`` divides.  Vectors that are null, empty, zero or hold null or non-finite
    components take no part; rows with the query's id are its own; ties go to the smaller id.
    """
    used = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    used = used.where(F.col("id").isNotNull() & finite("v") & F.exists("v", lambda x: x != 0))
    return search(used, F.col("id") % every == 0, k, "double", nearest(k, beam))


def approximate_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 nearest embeddings by cosine of every 50th embedding, as the graphs find them."""
    return nearest_neighbours(read_table(spark, base_dir, "embeddings"))
