"""Search queries against all vectors, shard by shard.

Vectors are dealt to shards of bounded size, one task each, and every query visits every shard.  A task prepares its shard
once (an index, approximations, residues) and then streams the queries past it, so vectors move once however many queries there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
BLOCK_QUERIES = 2048


def finite(vector: str) -> Column:
    """Whether a vector column is neither null nor empty and holds only finite numbers."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def integers(vector: str, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down to a whole number."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    return np.concatenate([np.zeros(0), *(c.flatten().to_numpy(zero_copy_only=False) for c in chunks)]).reshape(-1, width)


def in_range(rows: np.ndarray) -> np.ndarray:
    """Each row times a power of two that brings its largest component near 1: same directions, and squares that neither vanish nor overflow."""
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, initial=0))[1][:, None])


def over_shards(
    vectors: DataFrame, queries: DataFrame, prepare: Callable[[pa.Table], Callable[[pa.Table], pa.Table]], schema: str,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """What each shard of ``vectors`` answers to all ``queries``; both have columns id and v (an array).

    ``prepare(shard)`` gets the vectors of a shard that have one length and returns a function that answers a block of queries
    of that length.  Columns that only one side has are null on the other.
    """
    shards = max(1, ceil(vectors.count() / shard_rows))
    own = vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")).withColumn("asks", F.lit(False))
    asked = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).withColumn("asks", F.lit(True))
    both = own.unionByName(asked, allowMissingColumns=True).withColumn("width", F.size("v"))
    # One shard is one partition; in it the vectors of each length come before the queries of that length.
    dealt = both.repartitionById(shards, F.col("shard")).sortWithinPartitions("width", "asks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width, held, answer = None, [], None
        for batch in batches:
            widths, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("width", "asks"))
            edges = np.flatnonzero((np.diff(widths) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for start, end in zip([0, *edges], [*edges, batch.num_rows]):
                if widths[start] != width:
                    width, held, answer = widths[start], [], None
                if not asks[start]:
                    held.append(batch.slice(start, end - start))
                    continue
                if held:
                    answer, held = prepare(pa.Table.from_batches(held)), []
                if answer:
                    for at in range(start, end, BLOCK_QUERIES):
                        yield from answer(pa.Table.from_batches([batch.slice(at, min(BLOCK_QUERIES, end - at))])).to_batches()

    return dealt.mapInArrow(run, schema)


def search(
    vectors: DataFrame, is_query: Column, k: int, kind: str,
    prepare: Callable[[np.ndarray, np.ndarray], Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]],
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest scores of each query among ``vectors`` (id long, v array), ties to the smaller id.

    ``prepare(ids, rows)`` indexes a shard and returns a function: of (query ids, query rows) it gives (query id, id, score) of
    what it finds, without the query's own row.  ``kind`` is the type of a score.  Only vectors of equal length are compared.
    """
    kinds = (pa.int64(), pa.int64(), pa.int64() if kind == "long" else pa.float64())

    def index(shard: pa.Table) -> Callable[[pa.Table], pa.Table]:
        width = shard["width"][0].as_py()
        best = prepare(shard["id"].to_numpy(), matrix(shard["v"], width))

        def answer(asking: pa.Table) -> pa.Table:
            found = best(asking["id"].to_numpy(), matrix(asking["v"], width))
            return pa.table([pa.array(x, t) for x, t in zip(found, kinds)], ["query_id", "vec_id", "score"])

        return answer

    found = over_shards(vectors, vectors.where(is_query), index, f"query_id long, vec_id long, score {kind}", shard_rows)
    return ranked(found, ["query_id"], k).select("query_id", "rank", "vec_id", "score")


def ranked(found: DataFrame, of: list[str], k: int, score: str = "score", id_col: str = "vec_id") -> DataFrame:
    """The ``k`` rows of highest score for each ``of``, ties to the smaller id, numbered from 1 in ``rank``."""
    order = Window.partitionBy(*of).orderBy(F.desc(score), id_col)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return places[np.lexsort((ids[places], -scores[places]))[:k]]
    return np.lexsort((ids, -scores))[:k]
