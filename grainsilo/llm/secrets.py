"""Secrets in whole texts: one automaton finds the lines that hold any, the rules' own expressions their spans."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainsilo.llm.automaton import Automaton, compile_rules
from grainsilo.llm.common import texts
from grainsilo.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """``find`` gives candidates from left to right without overlap; those stay that ``keep`` matches as a whole.

    What ``rest`` matches right after a candidate belongs to the secret too; only ``rest`` may cross line breaks.
    """

    kind: str
    find: str
    keep: str
    rest: str = ""


_ASSIGN = r"""(?i:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]%s)"""

BASE_RULES = (
    Rule("assign", _ASSIGN % "+", _ASSIGN % "{6,}"),
    Rule("access", r"AKIA[A-Z0-9]+", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}", r"[0-9a-f]{24,}"),
)
_KEY = r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"
# After a private key's first line: all up to its last line, before any other key or certificate begins or ends.  Where the last
# line is missing: the base64 lines that follow, which may be quoted, indented or joined by written-out line breaks.
_BETWEEN = r"""(?:[\s"'>#*,;|]|\\[nrt]|\+(?=\s))*"""
_KEY_REST = (
    r"[^-]*(?:-(?!----(?:BEGIN|END)\x20)[^-]*)*-----END\x20(?:[A-Z]+\x20)?PRIVATE\x20KEY-----"
    rf"|(?:{_BETWEEN}(?:Proc-Type|DEK-Info):[^\n\\]*)*(?:{_BETWEEN}[A-Za-z0-9+/=]{{16,}})+"
    rf"""(?:{_BETWEEN}[A-Za-z0-9+/]+={{0,2}}(?=["'\\\r\n]|\Z))?"""
)
# Private keys, signed web tokens, and the access tokens of code hosts, chat services and map services.
MORE_RULES = (Rule("private_key", _KEY, _KEY, _KEY_REST),) + tuple(
    Rule(kind, pattern, pattern)
    for kind, pattern in (
        ("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
        ("code_token", r"gh[pousr]_[A-Za-z0-9]+"),
        ("chat_token", r"xox[abprs]-[A-Za-z0-9-]+"),
        ("service_key", r"AIza[A-Za-z0-9_-]+"),
    )
)
RULES = BASE_RULES + MORE_RULES
SLICE = 1000
MASK = "[SECRET]"

Span = tuple[str, int, int]


@lru_cache(maxsize=4)
def automaton(rules: tuple[Rule, ...]) -> Automaton:
    return compile_rules([r.find for r in rules])


@lru_cache(maxsize=4)
def _expressions(rules: tuple[Rule, ...]) -> list[tuple[str, re.Pattern, re.Pattern, re.Pattern]]:
    return [(r.kind, *(re.compile(e, re.ASCII) for e in (r.find, r.keep, r.rest))) for r in rules]


def find_secrets(strings: list[str], rules: tuple[Rule, ...] = RULES) -> list[list[Span]]:
    """(kind, start, end) of each text's secrets in code points, by start and then in the rules' order.

    No rule's ``find`` matches a newline, so none of its secrets starts in a line without a hit.
    """
    raw = [s.encode() for s in strings]
    data = np.frombuffer(b"\n".join(raw), np.uint8)
    places, bits = automaton(rules).hits(data)
    starts = np.concatenate([[0], np.cumsum([len(r) + 1 for r in raw])]).astype(np.int64)
    breaks = np.flatnonzero(data == ord("\n"))
    line = np.searchsorted(breaks, places)
    found: list[list[Span]] = [[] for _ in strings]
    last, at, point = -1, 0, 0
    for n, rule in sorted({(int(n), i) for i in range(len(rules)) for n in np.unique(line[bits >> i & 1 == 1])}):
        begin = int(breaks[n - 1]) + 1 if n else 0
        end = int(breaks[n]) if n < len(breaks) else len(data)
        doc = int(np.searchsorted(starts, begin, side="right")) - 1
        if doc != last:
            last, at, point = doc, 0, 0
        begin, end = begin - int(starts[doc]), end - int(starts[doc])
        point, at = point + len(raw[doc][at:begin].decode()), begin
        kind, find, keep, rest = _expressions(rules)[rule]
        stop = point + len(raw[doc][begin:end].decode())
        for m in find.finditer(strings[doc], point, stop):
            if keep.fullmatch(m[0]):
                more = rest.match(strings[doc], m.end())
                found[doc].append((kind, m.start(), more.end() if more else m.end()))
    order = {r.kind: i for i, r in enumerate(rules)}
    return [sorted(spans, key=lambda s: (s[1], order[s[0]])) for spans in found]


def masked(text: str, spans: list[Span]) -> str:
    """The text with each stretch covered by secrets replaced by a mark."""
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*out, text[at:]])


_SPANS = "array<struct<kind:string,start:long,end:long>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def secret_spans(text: Column | str, rules: tuple[Rule, ...] = RULES) -> Column:
    """Array of (kind, start, end) for a text column; empty for null or empty texts."""

    @F.arrow_udf(_SPANS)
    def run(column: pa.Array) -> pa.Array:
        found = [x for i in range(0, len(column), SLICE) for x in find_secrets(texts(column[i : i + SLICE]), rules)]
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in found], _SPAN_TYPE)

    return run(text)


def mask_secrets(text: Column | str, rules: tuple[Rule, ...] = RULES) -> Column:
    """A text column with its secrets masked; null stays null."""

    @F.arrow_udf("string")
    def run(column: pa.Array) -> pa.Array:
        out = []
        for i in range(0, len(column), SLICE):
            pa.default_memory_pool().release_unused()
            part = column[i : i + SLICE].to_pylist()
            out += [t and masked(t, spans) for t, spans in zip(part, find_secrets([t or "" for t in part], rules))]
        return pa.array(out, pa.string())

    return run(text)


def _of(kinds: list[str]) -> Column:
    return F.filter("found", lambda s: s["kind"].isin(kinds))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_documents(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, secrets of each base kind, a digest of the base spans, and all spans.

    Null texts count as empty, repeated rows are scanned each, and an empty table gives no rows.
    """
    found = docs.select("doc_id", secret_spans("text").alias("found"))
    base = [r.kind for r in BASE_RULES]
    counts = [F.size(_of([kind])).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(_joined(_of(base)), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))


def secrets_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    return scan_documents(read_table(spark, base_dir, "documents"))
