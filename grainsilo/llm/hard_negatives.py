"""Hard negatives: rows of another label that score close to an anchor's positives.

Components are whole numbers, and so are the scores.  They are computed in residues: the matrices are multiplied modulo several
small primes, where single precision is exact, and the signed products are rebuilt from their residues.  Nothing is rounded, and
the multiplication runs at the speed of 32-bit floats.

A first pass over all rows finds each anchor's positives, a second the negatives that fit each positive.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainsilo.llm.common import store
from grainsilo.llm.vectors import finite, integers, matrix, over_shards, ranked, top

# The largest primes below 1024.  Products of 64 pairs of residues between -510 and 510 stay below 2^24, so floats hold their sums.
PRIMES = (1021, 1019, 1013, 1009, 997, 991, 983)
SLICE = 64
ANCHORS = 256
SHARD_ROWS = 16384


def _centred(x: np.ndarray, prime: int) -> np.ndarray:
    """Residues between -(prime - 1) / 2 and (prime - 1) / 2."""
    half = prime // 2
    return (x + half) % prime - half


class ResidueProducts:
    """Exact inner products of whole-number rows with queries; every product must fit in 64 bits."""

    def __init__(self, rows: np.ndarray):
        self.rows, self.longest = rows, float(np.abs(rows).max(initial=0)) * rows.shape[1]
        self.residues: dict[int, np.ndarray] = {}

    def _modulo(self, queries: np.ndarray, prime: int) -> np.ndarray:
        if prime not in self.residues:
            self.residues[prime] = _centred(self.rows, prime).astype(np.float32)
        own, asked, total = self.residues[prime], _centred(queries, prime).astype(np.float32), 0
        for at in range(0, own.shape[1], SLICE):
            total = total + (asked[:, at : at + SLICE] @ own[:, at : at + SLICE].T).astype(np.int32) % prime
        return total

    def __call__(self, queries: np.ndarray) -> np.ndarray:
        """Products with each row, one line a query.

        The Chinese remainder theorem in mixed radix: each prime adds a digit to what the primes before it settle.
        """
        largest = self.longest * float(np.abs(queries).max(initial=0))
        if largest >= 2**63:
            raise OverflowError("products of these components may not fit in 64 bits")
        found, settled = np.zeros((len(queries), len(self.rows)), np.int64), 1
        for prime in PRIMES:
            digit = _centred((self._modulo(queries, prime) - found % prime) * pow(settled, -1, prime), prime)
            found += digit * np.int64(settled)
            settled *= prime
            if settled > 2 * largest + 1:
                break
        return found


def _answer(ids: np.ndarray, labels: np.ndarray, products: ResidueProducts, pick: Callable, width: int, asking: pa.Table) -> pa.Table:
    queries, found = matrix(asking["v"], width).astype(np.int64), []
    for at in range(0, len(queries), ANCHORS):
        block = asking.slice(at, ANCHORS)
        for anchor, scores in zip(block.drop_columns(["v"]).to_pylist(), products(queries[at : at + ANCHORS])):
            found += pick(anchor, ids, labels, scores)
    columns = zip(*found) if found else ((),) * 5
    return pa.table([pa.array(np.concatenate(c) if c else [], pa.int64()) for c in columns], COLUMNS)


COLUMNS = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]


def _over_rows(rows: DataFrame, anchors: DataFrame, pick: Callable) -> DataFrame:
    """(anchor_id, positive_id, positive_score, vec_id, score) that ``pick`` finds for each anchor in each shard."""

    def prepare(shard: pa.Table) -> Callable[[pa.Table], pa.Table]:
        width = shard["width"][0].as_py()
        ids, one = np.unique(shard["id"].to_numpy(), return_index=True)  # rows of equal id share a shard
        products = ResidueProducts(matrix(shard["v"], width).astype(np.int64)[one])
        return partial(_answer, ids, shard["label"].to_numpy()[one], products, pick, width)

    return over_shards(rows, anchors, prepare, ", ".join(f"{c} long" for c in COLUMNS), SHARD_ROWS)


def hard_negatives(
    vectors: DataFrame, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100, every: int = 100,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows whose id ``every`` divides.

    Scores are inner products with the anchor of components ``floor(256 * x)``.  An anchor's positives are the highest-scoring other rows
    of its label; the negatives of a positive are the highest-scoring rows of other labels between ``least`` and ``most`` percent of
    the positive's score.  Ties go to the smaller id.  Rows without an id or label, and vectors that are null, empty or hold null or
    non-finite components, take no part.  Of rows that repeat an id one counts.  Vectors of different length are not compared.
    An empty table gives no rows.
    """
    used = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("name"), F.col(vector_col).alias("v"))
    used = used.where(F.col("id").isNotNull() & F.col("name").isNotNull() & finite("v"))
    rows = store(used.select("id", F.xxhash64("name").alias("label"), integers("v").alias("v")))
    anchors = rows.where(F.col("id") % every == 0).groupBy("id").agg(F.min(F.struct("label", "v")).alias("_r")).select("id", "_r.label", "_r.v")

    def same_label(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> list:
        near = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["id"]))
        near = near[top(ids[near], scores[near], positives)]
        none = np.zeros(len(near), np.int64)
        return [(np.full(len(near), anchor["id"]), none, none, ids[near], scores[near])]

    def other_label(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> list:
        found = []
        bounds = [(p["positive_id"], p["positive_score"], -(-least * p["positive_score"] // 100), most * p["positive_score"] // 100) for p in anchor["wanted"]]
        near = np.flatnonzero((scores >= min(b[2] for b in bounds)) & (scores <= max(b[3] for b in bounds)) & (labels != anchor["label"]))
        for positive, score, low, high in bounds:
            fits = near[(scores[near] >= low) & (scores[near] <= high)]
            fits = fits[top(ids[fits], scores[fits], negatives)]
            found.append((np.full(len(fits), anchor["id"]), np.full(len(fits), positive), np.full(len(fits), score), ids[fits], scores[fits]))
        return found

    chosen = ranked(_over_rows(rows, anchors, same_label), ["anchor_id"], positives)
    wanted = chosen.groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))).alias("wanted"))
    asking = store(anchors.join(wanted, anchors.id == wanted.anchor_id).select("id", "label", "v", "wanted"))
    found = ranked(_over_rows(rows, asking, other_label), ["anchor_id", "positive_id"], negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
