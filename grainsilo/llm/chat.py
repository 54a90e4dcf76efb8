"""Format conversations for training, in windows that fit a token budget.

The template marks each turn with ``<|role|>`` and ends it with ``<|end|>``.  Where a text holds ``<|`` it is written ``<\\|``, and a
backslash run before ``|`` after ``<`` gets one more, so no text can pass for a mark and every text can be read back.

Sums of the turns' tokens before each turn choose the windows: a turn belongs to the window in which its last token
falls.  Windows start and end with whole turns.  Each repeats the system turn and a limited part of the turns before
it, as context; only the window's own assistant turns are targets of the loss, so each is learnt once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

END = "<|end|>"
_TURN = re.compile(r"<\|role:(.*?)\|>\n(.*?)<\|end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The turn as formatted, and where its text starts and ends in it."""
    head = f"<|role:{escape(role)}|>\n"
    body = escape(text)
    return f"{head}{body}{END}\n", len(head), len(head) + len(body)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted window."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def windows(
    turns: DataFrame, budget: int = 2048, history: int = 512, chars_per_token: float = 4.0,
    conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """One row per window: conv_id, window, text, own_from (where its own turns start), own_turns, loss (list of start, end).

    ``budget`` bounds a window's own turns in estimated tokens, but for a turn that is longer by itself; it stays whole.
    ``history`` bounds the repeated turns, the nearest ones first.  Null roles and texts count as empty; turns of equal number
    are ordered by role and text; null conversations are one conversation.  An empty table gives no rows.  Offsets are code points.
    """
    order = ["turn", "role", "text"]
    rows = turns.select(
        F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    ).withColumn("tokens", F.ceil((F.length("text") + F.length("role")) / chars_per_token) + 4)
    whole = Window.partitionBy("conv_id").orderBy(*order)
    placed = rows.withColumn("place", F.row_number().over(whole)).withColumn("sum", F.sum("tokens").over(whole.rowsBetween(Window.unboundedPreceding, 0)))
    placed = placed.withColumn("window", F.floor((F.col("sum") - 1) / budget))
    columns = ["conv_id", "place", "role", "text", "tokens", "window"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Turns arrive in order; only the open window, the system turn and the last turns are held."""
        made, conv, window, system, past, own = [], (), None, None, [], []

        def close() -> tuple:
            nonlocal past
            shown, left = [], history
            for turn in reversed(past):
                left -= turn[2]
                if left < 0:
                    break
                shown.insert(0, turn[:2])
            context = ([system] if system and system not in shown and window_has_past else []) + shown
            text, loss = "".join(format_turn(*t)[0] for t in context), []
            start, parts = len(text), [text]
            at = start
            for role, said, _ in own:
                part, a, b = format_turn(role, said)
                if role == "assistant":
                    loss.append({"start": at + a, "end": at + b})
                parts.append(part)
                at += len(part)
            past = (past + own)[-history:]
            return conv[0], window, "".join(parts), start, len(own), loss

        window_has_past = False
        for batch in batches:
            for r in batch.to_pylist():
                if own and ((r["conv_id"],) != conv or r["window"] != window):
                    made.append(close())
                    own, window_has_past = [], True
                if (r["conv_id"],) != conv:
                    conv, system, past, window_has_past = (r["conv_id"],), None, [], False
                window = r["window"]
                if r["role"] == "system" and r["place"] == 1:
                    system = (r["role"], r["text"])
                own.append((r["role"], r["text"], r["tokens"]))
                if len(made) >= 1000:
                    yield _batch(made)
                    made = []
        if own:
            made.append(close())
        if made:
            yield _batch(made)

    ordered = placed.select(*columns).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.mapInArrow(run, "conv_id long, window long, text string, own_from long, own_turns long, loss array<struct<start:long,end:long>>")


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), _SPANS)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["conv_id", "window", "text", "own_from", "own_turns", "loss"])


def read_back(formatted: DataFrame) -> DataFrame:
    """One row per conversation: what its windows hold, read from the formatted texts alone.

    conv_id, n_turns, turns_sha256 (role, newline, text, newline for each turn), loss_chars and loss_sha256 (all text under the loss mask),
    formatted_chars.  Windows are read one after the other, so a long conversation never stands in memory whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        conv, state, made = (), None, []
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        finish = lambda: (conv[0], state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])
        for batch in batches:
            for r in batch.to_pylist():
                if (r["conv_id"],) != conv:
                    if conv:
                        made.append(finish())
                    conv, state = (r["conv_id"],), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_turns(r["text"][r["own_from"] :]):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                for span in r["loss"]:
                    learnt = unescape(r["text"][span["start"] : span["end"]])
                    state[2] += len(learnt)
                    state[3].update(learnt.encode())
                state[4] += len(r["text"])
            if made:
                yield pack(made)
                made = []
        if conv:
            yield pack([finish()])

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return ordered.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
