"""Packing: every id once, full gapless sequences, steady source proportions, ids as the tokenizer gives them."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from grainsilo.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Made-up texts with odd white space, marks and control strings.
ODD = [None, "", " ", "  two  spaces ", "line\n\n next \n\tline", "a b  c", "it's 12,5 % <|endoftext|> x", "日本語 text 🙂🙂", "x\x1c y \x1c", "nospace" * 500, "a 　 b\r\n c"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


def check(rows, docs, tokenizer, length):
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for doc_id, text, _ in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        at = 0
        for r in sorted(by_doc[doc_id], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids == np.array(ids[at : at + r.length], "<u4").tobytes()
            at += r.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= length and at.bit_count() == 1
    return by_sequence


def test_pieces(spark, tokenizer):
    rng = random.Random(3)
    docs = [(i, t, None) for i, t in enumerate(ODD)]
    docs += [(100 + i, " ".join(rng.choices(["the", "grain", "Yield,", "1866\n", "rose"], k=rng.randrange(1, 400))), rng.choice("aaaabbc")) for i in range(300)]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string").repartition(5)
    rows = packing.pack(table, PATH, length=64, window=1024).collect()
    sequences = check(rows, docs, tokenizer, 64)
    totals = Counter()
    for r in rows:
        totals[r.source] += r.length
    for first in range(0, len(sequences) - 32, 16):
        part = Counter()
        for s in range(first, first + 16):
            for r in sequences[s]:
                part[r.source] += r.length
        for source, n in totals.items():
            assert abs(part[source] - 1024 * n / sum(totals.values())) <= 128
    given = packing.pack(table, PATH, length=64, window=256, shares={"a": 0.5, "b": 0.5}).collect()
    check(given, docs, tokenizer, 64)
    described = packing.described(packing.pack(table, PATH, length=64)).first()
    assert described.ids_crc32 >= 0
    assert packing.pack(table.limit(0), PATH).count() == 0


def test_small_sources_keep_documents_whole(spark, tokenizer):
    """A document of a tiny source is not spread over all sequences, and each of very many sources keeps its own share."""
    docs = [(0, "grain " * 600, "tiny")] + [(i, "grain " * 60, f"s{i % 1000}") for i in range(1, 20_001)]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string")
    rows = packing.pack(table, PATH).select("doc_id", "source", "length", "sequence_id").collect()
    assert sum(r.doc_id == 0 for r in rows) <= 2
    last, halves = max(r.sequence_id for r in rows), defaultdict(Counter)
    for r in rows:
        halves[r.source][r.sequence_id > last / 2] += r.length
    assert all(abs(h[True] - h[False]) <= 4 * 61 for source, h in halves.items() if source != "tiny")


def test_many_small_windows(spark, tokenizer):
    docs = [(i, "grain " * (i % 17), f"s{i % 9}") for i in range(90)]
    check(packing.pack(spark.createDataFrame(docs, "doc_id long, text string, source string"), PATH, length=32, window=100).collect(), docs, tokenizer, 32)


def test_checksum(spark):
    ids = np.array([5, 1], "<u4").tobytes()
    row = spark.createDataFrame([(1, "a", 0, 2, ids, 2, 0, 0)], ", ".join(f"{c} {k}" for c, k in zip(packing.PIECE_COLUMNS, packing.PIECE_TYPES)))
    assert packing.described(row).first().ids_crc32 == zlib.crc32(ids)
