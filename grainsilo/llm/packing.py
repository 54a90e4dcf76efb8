"""Pack documents into token sequences whose sources keep their target proportions throughout.

Each source is a queue of documents, served by deficit round-robin.  In every round (a window of ``window`` tokens) a source is
credited its share.  It serves the next document once its credit covers half of it and carries the rest, credit or debt, so a small source waits
some rounds and then serves a whole document, as often early as late.  Documents longer than a 32nd of a window are served in parts of that size.

The round of a document follows from the tokens before it in its source alone, and its place from the tokens of earlier rounds.
Both are sums over a distributed table, so deficits carry across windows and partitions without passing state on.

Windows follow each other without a gap and are cut every ``length`` tokens, so sequences are full.  What is left at
the end is cut into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from grainsilo.llm.common import store, texts
from grainsilo.llm.words import WordEncoder
from grainsilo.operators.ranking import prefix_sums
from grainsilo.sources.tables import read_table

BATCH = 500
# A window holds at least so many servings.
SERVINGS = 32


# How byte-level vocabularies write bytes: printable ones as they are, the others from U+0100 on.
_UNPRINTED = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_BYTES = {chr(256 + i): chr(b) for i, b in enumerate(_UNPRINTED)}
# The parts of words that such vocabularies encode one by one.
_UNITS = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_LATIN = "\u0250"


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """Encoder for a tokenizer file with byte-level word splitting; ids are unsigned 32-bit numbers.

    Such a vocabulary numbers its entries in the order of their merges, so a faster encoder gives the same ids.  It
    takes words of ASCII or Latin letters; the tokenizer itself takes all others and those with control strings.
    """
    tokenizer = Tokenizer.from_file(path)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    ranks = {"".join(_BYTES.get(c, c) for c in t).encode("latin-1"): i for t, i in tokenizer.get_vocab(with_added_tokens=False).items() if t not in special}
    quick = tiktoken.Encoding("words", pat_str=_UNITS, mergeable_ranks=ranks, special_tokens={})

    def encode(string: str) -> bytes:
        if (string.isascii() or string[1:].isalpha() and max(string) < _LATIN) and not any(s in string for s in special):
            return array("I", quick.encode_ordinary(string)).tobytes()
        return array("I", tokenizer.encode(string, add_special_tokens=False).ids).tobytes()

    return WordEncoder(encode, marks=".,;:!?")


def tokenise(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """(doc_id, source, ids, n, chunk, row, before): each whole text's ids, and its place in its source's queue.

    ``row`` numbers the rows of one task (the chunk); ``before`` counts the source's tokens in its earlier rows.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, chunk, served = word_encoder(tokenizer_path), TaskContext.get().partitionId(), {}
        row = 0
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH):
                batch = whole.slice(start, BATCH)
                ids = [encoder.text_ids(t) + end for t in texts(batch.column(1))]
                sources = texts(batch.column(2))
                before = []
                for source, x in zip(sources, ids):
                    before.append(served.get(source, 0))
                    served[source] = before[-1] + len(x) // 4
                columns = [batch.column(0), pa.array(sources), pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array([chunk] * len(ids), pa.int32()), pa.array(range(row, row + len(ids)), pa.int64()), pa.array(before, pa.int64())]
                row += len(ids)
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "source", "ids", "n", "chunk", "row", "before"])

    chosen = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"), F.col(source_col).cast("string"))
    return chosen.mapInArrow(run, "doc_id long, source string, ids binary, n long, chunk int, row long, before long")


class Sequences:
    """How the stream of all windows, of ``total`` tokens, is cut."""

    def __init__(self, total: int, length: int):
        self.length, self.full = length, total // length * length
        tail = [1 << b for b in reversed(range(length.bit_length())) if (total - self.full) >> b & 1]
        self.starts = [*accumulate(tail, initial=self.full)]

    def pieces(self, place: int, n: int) -> Iterator[tuple[int, int, int, int]]:
        """(tokens before the piece, length, sequence, offset) for ``n`` tokens from ``place`` on."""
        done = 0
        while done < n:
            if place < self.full:
                sequence, offset = divmod(place, self.length)
                room = self.length - offset
            else:
                k = bisect_right(self.starts, place) - 1
                sequence, offset, room = self.full // self.length + k, place - self.starts[k], self.starts[k + 1] - place
            some = min(room, n - done)
            yield done, some, sequence, offset
            done, place = done + some, place + some


def served(tokens: DataFrame, window: int, shares: dict[str, float] | None) -> DataFrame:
    """(chunk, row, start, size, place): where each serving of a document begins in the stream of all windows."""
    servings = tokens.select("chunk", "row", "source", "n", "before").withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(max(1, window // SERVINGS)).cast("long"))))
    servings = servings.withColumn("size", F.least(F.lit(max(1, window // SERVINGS)), F.col("n") - F.col("start")))
    parts = tokens.groupBy("chunk", "source").agg(F.sum("n").alias("n"))
    share = F.col("total").cast("double")
    if shares:
        share = F.coalesce(F.create_map(*[F.lit(x) for name in shares for x in (name, float(shares[name]))])[F.col("source")], F.lit(float(min(shares.values()))))
    sources = parts.groupBy("source").agg(F.sum("n").alias("total")).withColumn("share", share)
    whole = sources.agg(F.sum("share")).first()[0]
    earlier = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)  # one row a chunk
    queues = parts.withColumn("base", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n").join(sources, "source")
    queues = store(queues.select("chunk", "source", "base", (F.col("share") / F.lit(whole) * window).alias("credit")))

    through = F.col("base") + F.col("before") + F.col("start") + F.col("size")
    servings = servings.join(queues, ["chunk", "source"]).withColumn("through", through).withColumn("round", F.ceil((F.col("through") - F.col("size") / 2) / F.col("credit")))
    # A round serves about one window of tokens, so its servings fit in a task.
    inside = Window.partitionBy("round").orderBy("source", "through").rowsBetween(Window.unboundedPreceding, -1)
    rounds = prefix_sums(servings.groupBy("round").agg(F.sum("size").alias("tokens")), ["round"], "tokens").select("round", "_before")
    placed = servings.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(rounds, "round")
    return placed.select("chunk", "row", "start", "size", (F.col("_before") + F.col("inside")).alias("place"))


def pack(
    docs: DataFrame, tokenizer_path: str, length: int = 2048, window: int = 65536, shares: dict[str, float] | None = None,
    end_id: int = 1, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """One row per piece of a document: doc_id, source, start, length, ids, doc_tokens, sequence_id, offset.

    ``shares`` gives sources their part of each window (others get what the smallest has); by default a source's
    share is its part of all tokens, so every source lasts to the end.  ``ids`` are little-endian unsigned 32-bit numbers.
    A null text is a document of only ``end_id``, a null source is the source without a name, repeated rows are packed each,
    and an empty table gives no rows.  ``length`` is a power of two.  The tokenizer file must be on every machine.
    """
    tokens = store(tokenise(docs, tokenizer_path, end_id, id_col, text_col, source_col))
    total = tokens.agg(F.sum("n")).first()[0] or 0
    places = served(tokens, window, shares).groupBy("chunk", "row").agg(F.collect_list(F.struct("start", "size", "place")).alias("servings"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = Sequences(total, length)
        for whole in batches:
            for first in range(0, whole.num_rows, BATCH):
                rows = []
                for r in whole.slice(first, BATCH).to_pylist():
                    for s in r["servings"]:
                        for done, n, sequence, offset in sequences.pieces(s["place"], s["size"]):
                            start = s["start"] + done
                            rows.append((r["doc_id"], r["source"], start, n, r["ids"][4 * start : 4 * (start + n)], r["n"], sequence, offset))
                kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], PIECE_COLUMNS)

    packed = tokens.select("chunk", "row", "doc_id", "source", "ids", "n").join(places, ["chunk", "row"])
    return packed.mapInArrow(run, ", ".join(f"{c} {k}" for c, k in zip(PIECE_COLUMNS, PIECE_TYPES)))


PIECE_COLUMNS = ["doc_id", "source", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
PIECE_TYPES = ["long", "string", "long", "long", "binary", "long", "long", "long"]


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens, with a checksum of its ids.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    return described(pack(read_table(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


def described(pieces: DataFrame) -> DataFrame:
    """Pieces with the CRC-32 of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")
