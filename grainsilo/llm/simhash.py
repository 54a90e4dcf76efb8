"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is set when more than half of the hashes of a text's word shingles
have it set.  Documents whose fingerprints differ in few bits are linked, and links are
followed to components.

Candidates come from Pigeonring filtering.  The bits form a ring of 8 equal segments.  If two fingerprints
differ in at most d bits, then from some segment on, every chain of l segments differs in at most
``l * d / 8`` bits.  The leading segments whose budget is zero must be equal and are the join key; the
budgets of the longer chains prune candidates before all bits are compared.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainsilo.llm.common import map_batches, store
from grainsilo.llm.components import connected_components
from grainsilo.sources.tables import read_table

SEGMENTS = 8
WIDTH = 64 // SEGMENTS
# Up to so many fingerprints under one key are compared with each other; beyond, with their one-bit variants.
LARGEST_BUCKET = 4096
# Long texts are hashed in blocks of so many bytes.
BLOCK_BYTES = 1 << 22

_hash = partial(xxhash.xxh64_intdigest, seed=42)
_SPACE = b" \t\n\v\f\r"


def _word_blocks(data: bytes):
    """Words of ``data`` in blocks; no word is cut."""
    start = 0
    while start < len(data):
        end = start + BLOCK_BYTES
        while end < len(data) and data[end] not in _SPACE:
            end += 1
        yield data[start:end].split()
        start = end


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of the ``shingle``-word sequences of a text, A-Z in lower case; 0 for no words."""
    ones, total, carried = np.zeros(64, np.int64), 0, []
    for block in _word_blocks((text or "").encode().lower()):
        words = carried + block
        n = len(words) - shingle + 1
        if n > 0:
            runs = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
            hashes = np.fromiter(map(_hash, runs), np.uint64, n)
            ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            total += n
        carried = words[max(0, n):]
    if not total:
        return _hash(b" ".join(carried)) if carried else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """(id, fp): the fingerprint of every whole text as a signed 64-bit number; null texts count as empty."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64).view(np.int64)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["id", "fp"])

    return map_batches(docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")), run, "id long, fp long")


def _budget(length: int, bits: int) -> int:
    """Bits in which a chain of ``length`` segments may differ."""
    return length * bits // SEGMENTS


def _bucket_links(values: np.ndarray, members: np.ndarray, bits: int, width: int = 256) -> list[tuple[int, int]]:
    """Links that connect what is within ``bits`` of each other in one bucket; at most one per member.

    ``values`` are turned so that the chain starts at the lowest bit.  Members are taken in blocks; each member is
    linked to the components of its near ones, so the links span every component of the bucket.
    """
    chains = [(np.uint64((1 << (WIDTH * l)) - 1), _budget(l, bits)) for l in range(1, SEGMENTS) if _budget(l + 1, bits) > _budget(l, bits)]
    root = np.arange(len(values))
    links = []

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for start in range(0, len(values), width):
        differ = values[start : start + width, None] ^ values[None, :]
        near = np.triu(np.ones(differ.shape, bool), start + 1)
        for mask, most in chains:
            near &= np.bitwise_count(differ & mask) <= most
        near &= np.bitwise_count(differ) <= bits
        for i, j in zip(*np.nonzero(near)):
            a, b = top(i + start), top(j)
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((int(members[i + start]), int(members[j])))
    return links


def near_links(prints: DataFrame, bits: int = 2, largest_bucket: int = LARGEST_BUCKET) -> DataFrame:
    """Edges (a, b) that connect all ``prints`` (rep long, fp long; fp distinct) within ``bits`` of each other.

    Pairs reachable through other links may be left out; components are the same.  A key shared by more than
    ``largest_bucket`` fingerprints is not searched in pairs: two fingerprints differ in at most 2 bits exactly if
    some value is within one bit of both, so each gives its 65 values and equal values are linked.
    """
    if not 1 <= bits <= 2:
        raise ValueError("bits must be 1 or 2")
    free = max(l for l in range(1, SEGMENTS) if _budget(l, bits) == 0)
    turned = F.array(*[
        F.struct(F.lit(s).alias("s"), (F.shiftrightunsigned("fp", s * WIDTH).bitwiseOR(F.shiftleft("fp", 64 - s * WIDTH)) if s else F.col("fp")).alias("v"))
        for s in range(SEGMENTS)
    ])
    keyed = prints.select("rep", "fp", F.explode(turned).alias("t")).select(
        "rep", "fp", "t.v", (F.col("t.v").bitwiseAND(F.lit((1 << (WIDTH * free)) - 1)) * SEGMENTS + F.col("t.s")).alias("key")
    )
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    keyed = keyed.join(shared, "key")
    buckets = keyed.where(F.col("n") <= largest_bucket).groupBy("key").agg(F.collect_list(F.struct("v", "rep")).alias("m"))

    def link(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = batch.column(0)
        v = lists.flatten().field(0).to_numpy(zero_copy_only=False).view(np.uint64)
        rep = lists.flatten().field(1).to_numpy(zero_copy_only=False)
        ends = np.cumsum([0, *lists.value_lengths().to_pylist()])
        found = [x for i, j in zip(ends, ends[1:]) for x in _bucket_links(v[i:j], rep[i:j], bits)]
        a, b = zip(*found) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    pairs = map_batches(buckets.select("m"), link, "a long, b long")
    flips = F.array(F.col("fp"), *[F.col("fp").bitwiseXOR(F.lit((1 << b) - (1 << 64) * (b == 63))) for b in range(64)])
    crowded = keyed.where(F.col("n") > largest_bucket).select("rep", "fp").distinct()
    around = crowded.select("rep", F.explode(flips).alias("z")).groupBy("z").agg(F.collect_list("rep").alias("m")).where(F.size("m") > 1)
    if bits == 1:
        # Within one bit: one of the two is itself a value of the other.
        own = crowded.select(F.col("rep").alias("b"), F.col("fp").alias("z"))
        return pairs.union(crowded.select(F.col("rep").alias("a"), F.explode(flips).alias("z")).join(own, "z").where("a <> b").select("a", "b"))
    return pairs.union(around.select(F.array_min("m").alias("a"), F.explode("m").alias("b")).where("a <> b"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, bits: int = 2,
    largest_bucket: int = LARGEST_BUCKET,
) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 hex digits), component_id (smallest id reachable).

    Null and empty texts have fingerprint zero and are linked like any other.  Repeated ids give repeated rows; an
    empty table gives none.  Other columns are not read.
    """
    prints = store(fingerprints(docs, id_col, text_col, shingle))
    distinct = store(prints.groupBy("fp").agg(F.min("id").alias("rep")).where("rep is not null"))
    roots = connected_components(near_links(distinct, bits, largest_bucket))
    named = distinct.join(roots, distinct.rep == roots.node, "left").select("fp", F.coalesce("component", "rep").alias("component_id"))
    return prints.join(named, "fp", "left").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate component: shingles of three words, at most two differing bits."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
