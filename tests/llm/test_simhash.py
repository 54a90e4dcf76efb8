"""SimHash fingerprints, links and components against brute force."""

from __future__ import annotations

import random
import re

import xxhash

from grainsilo.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int], bits: int) -> dict[int, int]:
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= bits and root[i] > root[j]:
                    root[i], changed = root[j], True
    return root


# Made-up texts: odd spacing, non-ASCII capitals, repeats, too few words.
TEXTS = [None, "", "  \t ", "one", "One  two", "Äpfel ÄPFEL x y", "a b c a b c a b c", "nbsp joined words here", "x " * 5000]


def test_fingerprint_matches_definition(monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_BYTES", 7)
    for text in TEXTS:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_components_match_brute_force(spark):
    rng = random.Random(1)
    prints = {}
    for centre in range(12):
        value = rng.getrandbits(64)
        for _ in range(12):
            for _ in range(rng.randrange(3)):
                value ^= 1 << rng.randrange(64)
            prints.setdefault(value, len(prints) + 100)
    by_id = {i: fp for fp, i in prints.items()}
    table = spark.createDataFrame([(i, fp - (1 << 64) * (fp >> 63)) for i, fp in by_id.items()], "rep long, fp long")
    for bits in (1, 2):
        want = plain_components(by_id, bits)
        for bucket in (4096, 3, 1):
            found = simhash.connected_components(simhash.near_links(table, bits, bucket)).collect()
            got = {i: i for i in by_id} | {r.node: r.component for r in found}
            assert got == want


def test_documents(spark):
    base = "the quick brown fox jumps over the lazy dog near the river bank today".split()
    rows = [(i, t, "en") for i, t in enumerate(TEXTS)] + [(50, " ".join(base), "x"), (40, " ".join(base).upper(), None), (40, " ".join(base), "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    texts = dict((i, t) for i, t, _ in rows)
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    want = plain_components(prints, 2)
    for r in got:
        assert r.fingerprint == f"{prints[r.doc_id]:016x}"
        assert r.component_id == want[r.doc_id]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
