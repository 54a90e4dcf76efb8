"""Exact top-k search with vector-approximation files.

Each vector's components are integers.  A shard keeps them a second time in 256 cells a component, one byte each.
A query first scans the cells, which bound every score from both sides, then reads exact vectors from the best bound
downwards until no bound reaches the k-th score found.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainsilo.llm.vectors import finite, integers, search, top
from grainsilo.sources.tables import read_table

CELLS = 256
READ = 64


def best_products(k: int):
    """Search function over one shard: the k largest inner products of integer vectors."""

    def prepare(ids, rows):
        rows = rows.astype(np.int64)
        low = rows.min(axis=0)
        step = (rows.max(axis=0) - low) // CELLS + 1
        return partial(best, ids, rows, ((rows - low) // step).astype(np.uint8), step, low + (step - 1) / 2)

    def best(ids, rows, cells, step, middle, query_ids, queries):
        queries = queries.astype(np.int64)
        found = []
        for first in range(0, len(queries), 256):
            block = queries[first : first + 256]
            guess = (block * step).astype(float) @ cells.T.astype(float) + (block @ middle)[:, None]
            slack = np.abs(block) @ ((step - 1) / 2) + 1e-9 * np.abs(guess).max(axis=1) + 1e-6
            for own, query, near, more in zip(query_ids[first : first + 256], block, guess, slack):
                order = np.argsort(-near, kind="stable")
                order = order[ids[order] != own]
                kept, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
                for at in range(0, len(order), READ):
                    if len(kept) == k and near[order[at]] + more < scores[-1]:
                        break
                    read = order[at : at + READ]
                    kept, scores = np.concatenate([kept, read]), np.concatenate([scores, rows[read] @ query])
                    first_k = top(ids[kept], scores, k)
                    kept, scores = kept[first_k], scores[first_k]
                found.append((np.full(len(kept), own), ids[kept], scores))
        return tuple(np.concatenate(x) for x in zip(*found))

    return prepare


def largest_products(vectors: DataFrame, k: int = 5, every: int = 50, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k largest inner products among all other rows.

    Components are ``floor(256 * x)``; queries are the rows whose id ``every`` divides.  Vectors that are null, empty or hold
    null or non-finite components take no part; rows with the query's id are its own; ties go to the smaller id.
    """
    used = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(F.col("id").isNotNull() & finite("v"))
    whole = used.select("id", integers("v").alias("v"))
    return search(whole, F.col("id") % every == 0, k, "long", best_products(k))


def exact_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 largest integer inner products of every 50th embedding."""
    return largest_products(read_table(spark, base_dir, "embeddings"))
