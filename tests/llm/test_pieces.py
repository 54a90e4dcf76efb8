"""SentencePiece models on the tokenizers library: same ids as the original library, exact round trip."""

from __future__ import annotations

import os

from grainsilo.llm import pieces
from grainsilo.sources.tables import read_table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# Made-up texts: runs of spaces, controls, scripts without pieces, the mark itself.
ODD = [None, "", " ", "   ", " a", "a ", "a  b   c", "x\n\n y\t\tz", "日本語 🙂🙂 ñandú", "\x00\x01", "▁a ▁ b", "<s> </s> <unk> <0x41>", "long" * 3000, "12 345,67 %", "é é ﬁ"]


def test_same_ids_and_round_trip(spark, medium):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, ids string")
    for r in pieces.encode_texts(docs, PATH).collect():
        text = ODD[r.doc_id] or ""
        assert r.parity, text
        assert r.decoded == pieces.codec(PATH).made.decode(r.ids, skip_special_tokens=False)
        assert r.decoded == text.replace("▁", " ") or "<" in text, text
    real = read_table(spark, medium, "documents").select("doc_id", "text")
    rows = pieces.encode_texts(real, PATH).join(real, "doc_id").collect()
    assert len(rows) == real.count() and all(r.parity and r.decoded == r.text for r in rows)
    assert pieces.encode_texts(real.limit(0), PATH).count() == 0
