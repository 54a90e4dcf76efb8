"""Near-duplicate vectors by a pivot-permutation index.

A vector is described by the reference points (pivots) nearest to it.  Near vectors have most of them in common.  Inverted lists hold the
vectors of each pivot; two vectors of a list are candidates when they share enough pivots, and their exact cosine decides.

Pivots have a fixed order, the rarest first.  Two vectors that share 4 of their 8 pivots already meet in the first 5, so a vector
is listed only there.  In larger tables a list belongs to several pivots at once (the first ones that two vectors share), which
keeps lists short.  A list that is still long, as where a third of all vectors are near copies, is compared block by block.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainsilo.llm.common import map_batches, store
from grainsilo.llm.components import connected_components
from grainsilo.llm.vectors import finite, in_range, matrix
from grainsilo.sources.tables import read_table

PIVOTS = 256
# Pivots come from so many vectors, and no two of them are as near as this cosine: near copies would describe each other by chance.
SAMPLE = 4096
APART = 0.9
DESCRIBING = 8
SHARED = 4
# Rows of a list that are held at once, and candidate pairs whose vectors are.
BLOCK = 4096
PAIRS = 50_000


def choose_pivots(sample: np.ndarray) -> np.ndarray:
    """Up to ``PIVOTS`` unit vectors of the sample that lie apart, those that describe the fewest vectors first."""
    kept = np.zeros((0, sample.shape[1]))
    for point in sample:
        if len(kept) < PIVOTS and not (kept @ point > APART).any():
            kept = np.vstack([kept, point])
    uses = np.bincount(nearest_pivots(sample, kept).ravel(), minlength=len(kept))
    return kept[np.argsort(uses, kind="stable")]


def nearest_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Numbers of the pivots nearest to each point, in increasing order."""
    near = min(DESCRIBING, len(pivots))
    return np.sort(np.argpartition(-(points @ pivots.T), near - 1, axis=1)[:, :near], axis=1)


def describe(units: DataFrame, pivots: dict[int, np.ndarray], together: int) -> DataFrame:
    """``units`` with ``sets``, the nearest pivots of ``v`` as bits, and ``lists``, the keys of the lists that hold it.

    ``pivots`` are those for each length of vector; lengths without any use the axes.  A key is made of ``together`` pivots.
    """
    columns = units.columns

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        widths = np.array([len(v) for v in batch.column("v")])
        sets, lists = np.zeros((len(widths), PIVOTS // 8), np.uint8), [None] * len(widths)
        for width in np.unique(widths):
            at = np.flatnonzero(widths == width)
            rows = in_range(matrix(batch.column("v").take(pa.array(at)), width))
            near = nearest_pivots(rows / np.linalg.norm(rows, axis=1)[:, None], pivots.get(width, np.eye(width)[:PIVOTS]))
            bits = np.zeros((len(at), PIVOTS), np.uint8)
            np.put_along_axis(bits, near, 1, axis=1)
            sets[at] = np.packbits(bits, axis=1, bitorder="little")
            # Two vectors share at least so many pivots; the first few of these lie among the first of either.
            shared = max(1, near.shape[1] - (DESCRIBING - SHARED))
            depth = min(together, shared)
            places = np.array(list(combinations(range(near.shape[1] - shared + depth), depth)))
            keys = (near[:, places] + 1) @ (PIVOTS + 1) ** np.arange(depth)
            for i, k in zip(at, keys):
                lists[i] = k
        added = [pa.array([s.tobytes() for s in sets], pa.binary()), pa.array(lists, pa.list_(pa.int64()))]
        return pa.RecordBatch.from_arrays([*batch.columns, *added], [*columns, "sets", "lists"])

    kinds = [f"{name} {kind}" for name, kind in units.dtypes]
    return map_batches(units, run, ", ".join([*kinds, "sets binary", "lists array<long>"]), rows=4096)


def near_in_list(members: pa.Table, key: int, width: int, between: bool, least: float) -> tuple[np.ndarray, np.ndarray]:
    """For each row of one list, how many copies it links to, and the smallest id linked to it through rows of the list.

    A pair that also meets in another list counts in one of them, that of the first pivots it shares.  ``between``: only rows of
    different blocks are compared.
    """
    ids, copies, block = (members[c].to_numpy() for c in ("id", "copies", "block"))
    rows = in_range(matrix(members["v"], width))
    rows = rows / np.linalg.norm(rows, axis=1)[:, None]
    sets = np.frombuffer(b"".join(members["sets"].to_pylist()), np.uint64).reshape(len(ids), -1)
    parts = 0
    while key:
        key, last = divmod(key, PIVOTS + 1)
        parts += 1
    upto = np.frombuffer(np.packbits(np.arange(PIVOTS) < last, bitorder="little").tobytes(), np.uint64)
    shared = max(1, int(np.bitwise_count(sets[0]).sum()) - (DESCRIBING - SHARED))
    links, root = np.zeros(len(ids), np.int64), np.argsort(np.argsort(ids, kind="stable"))
    first = np.flatnonzero(block == block.min()) if between else np.arange(len(ids))
    step = max(1, PAIRS * 20 // max(1, len(ids)))
    for at in range(0, len(first), step):
        i = first[at : at + step]
        both = np.zeros((len(i), len(ids)), np.uint8)
        early = np.zeros_like(both)
        for word in range(sets.shape[1]):
            common = sets[i, word][:, None] & sets[None, :, word]
            both += np.bitwise_count(common)
            early += np.bitwise_count(common & upto[word])
        fits = (both >= shared) & (early == parts)
        fits &= (block != block.min())[None, :] if between else i[:, None] < np.arange(len(ids))[None, :]
        a, b = np.nonzero(fits)
        a = i[a]
        near = np.concatenate([np.zeros(0, bool), *(
            np.einsum("ij,ij->i", rows[a[p : p + PAIRS]], rows[b[p : p + PAIRS]]) >= least for p in range(0, len(a), PAIRS)
        )])
        a, b = a[near], b[near]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        while (root[a] != root[b]).any():
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            down = np.arange(len(root))
            np.minimum.at(down, high, low)
            while (down[down] != down).any():
                down = down[down]
            root = down[root]
    return links, np.sort(ids)[root]


def near_duplicate_vectors(
    vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """One row per vector: vec_id, n_links (other vectors linked directly), component_id (smallest id reachable), kept (it is that one).

    Vectors of one label are linked when the index finds them and their cosine is ``least`` or more.  Equal vectors are indexed
    once and counted each.  Vectors that are null, empty, zero or hold null or non-finite components, and rows without a label or id, link
    with nothing; nor do vectors of different length.  Repeated rows count as separate vectors; rows of one id share its links'
    component.  An empty table gives no rows.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"), F.col(vector_col).alias("v"), F.col(label_col).isNotNull().alias("named"))
    usable = F.col("id").isNotNull() & F.col("named") & finite("v") & F.exists("v", lambda x: x != 0)
    # Two hashes of 64 bits stand for a label and vector.
    rows = rows.withColumn("h", F.when(usable, F.struct(F.xxhash64("label", "v").alias("a"), F.xxhash64(F.lit(1), "v", "label").alias("b"))))
    units = rows.where("h is not null").groupBy("h", "label").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("v").alias("v"))
    units = store(units.select("id", "label", "copies", "v", F.col("h.a").alias("a"), F.col("h.b").alias("b")))
    total, sample = units.count(), {}
    for r in units.orderBy("a", "b").limit(SAMPLE).select("v").collect():
        sample.setdefault(len(r.v), []).append(r.v)
    pivots = {}
    for width, points in sample.items():
        points = in_range(np.array(points, float))
        pivots[width] = choose_pivots(points / np.linalg.norm(points, axis=1)[:, None])
    # So many pivots a list that an average one fits in a block.
    listed = lambda depth: total * comb(DESCRIBING - SHARED + depth, depth) / comb(PIVOTS, depth)
    together = next((d for d in range(1, SHARED) if listed(d) <= BLOCK), SHARED)
    described = store(describe(units, pivots, together)).withColumn("width", F.size("v"))

    one = ["label", "width", "list"]
    long = described.select("label", "width", F.explode("lists").alias("list")).groupBy(*one).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = described.withColumn("list", F.explode("lists")).drop("lists").join(long.where("blocks > 1"), one, "left").fillna(1, ["blocks"])
    members = members.withColumn("block", F.expr("cast(pmod(a, blocks) as int)")).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    members = members.withColumn("x", F.least("block", "other")).withColumn("y", F.greatest("block", "other"))

    def run(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        _, width, number, x, y = (k.as_py() for k in key)
        links, first = near_in_list(group, number, width, x != y, least)
        some = pa.array(links > 0)
        return pa.table([group["a"], group["b"], group["id"], pa.array(links), pa.array(first)], ["a", "b", "id", "links", "first"]).filter(some)

    found = store(members.groupBy(*one, "x", "y").applyInArrow(run, "a long, b long, id long, links long, first long"))
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("first").alias("b")))
    counted = found.groupBy("a", "b").agg(F.sum("links").alias("links"))
    classes = units.select("a", "b", "id", "copies").join(counted, ["a", "b"], "left").join(roots, F.col("id") == roots.node, "left")
    classes = classes.select(F.struct("a", "b").alias("h"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    named = rows.select("id", "h").join(classes, "h", "left")
    return named.select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embeddings of one label whose cosine is 0.98 or more: links and component of each."""
    return near_duplicate_vectors(read_table(spark, base_dir, "embeddings"))
