"""Encode and decode texts with a SentencePiece model on the tokenizers library.

The model file is read field by field; its normaliser, its mark for spaces, its scores and its byte fallback are rebuilt as a
tokenizer.  Each text's ids are compared with those of the SentencePiece library itself.
"""

from __future__ import annotations

import os
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from grainsilo.llm.common import map_batches, texts
from grainsilo.llm.words import WordEncoder
from grainsilo.sources.tables import read_table

MARK = "▁"
UNKNOWN, CONTROL, BYTE = 2, 3, 6  # types of pieces; 1 is a normal one, 4 user-defined
UNIGRAM, PAIRS = 1, 2  # kinds of models


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of a protocol-buffer message: whole numbers as int, all else as bytes."""
    at = 0

    def whole() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        number, kind = divmod(whole(), 8)
        if kind == 0:
            yield number, whole()
            continue
        size = {1: 8, 5: 4}.get(kind) or whole()
        yield number, data[at : at + size]
        at += size


class PieceModel:
    """What a SentencePiece model file says: ``pieces`` (text, score, type), and how texts are normalised."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            parts = list(_fields(file.read()))
        message = lambda number: dict(_fields(b"".join(v for n, v in parts if n == number)))
        self.pieces = [(p[1].decode(), struct.unpack("<f", p.get(2, bytes(4)))[0], p.get(3, 1)) for p in (dict(_fields(v)) for n, v in parts if n == 1)]
        trainer, normalizer = message(2), message(3)
        self.kind = trainer.get(3, UNIGRAM)
        self.characters = normalizer.get(2, b"")
        self.leading_space = bool(normalizer.get(3, 1))
        self.single_spaces = bool(normalizer.get(4, 1))
        self.unknown = next(i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN)
        self.bytes = any(p[2] == BYTE for p in self.pieces)

    def tokenizer(self) -> Tokenizer:
        """The same model as a tokenizer, without the space before a text's first word."""
        ids = {piece: i for i, (piece, _, _) in enumerate(self.pieces)}
        if self.kind == UNIGRAM:
            model = models.Unigram([(piece, score) for piece, score, _ in self.pieces], self.unknown, self.bytes)
        elif self.kind == PAIRS:
            # Joining two pieces ranks as high as the piece that they make.
            joined = [(-score, ids[piece[:i]], ids[piece[i:]], piece[:i], piece[i:]) for piece, score, kind in self.pieces if kind == 1 for i in range(1, len(piece)) if piece[:i] in ids and piece[i:] in ids]
            model = models.BPE(ids, [(a, b) for *_, a, b in sorted(joined)], unk_token=self.pieces[self.unknown][0], fuse_unk=True, byte_fallback=self.bytes)
        else:
            raise ValueError("only unigram and pair-merging models are supported")
        made = Tokenizer(model)
        steps = [normalizers.Precompiled(self.characters)] if self.characters else []
        steps += [normalizers.Replace(Regex(" {2,}"), " ")] if self.single_spaces else []
        made.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
        made.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *([decoders.Strip(" ", 1, 0)] if self.leading_space else [])])
        return made


class Codec:
    """Encodes and decodes whole texts.  Words are encoded one by one where no piece goes on after a word's end."""

    def __init__(self, path: str):
        self.model = PieceModel(path)
        self.made = self.model.tokenizer()
        separate = not any(MARK in piece.lstrip(MARK) for piece, _, kind in self.model.pieces if kind == 1)
        encode = lambda s: array("I", self.made.encode(s, add_special_tokens=False).ids).tobytes()
        self.encode_text = WordEncoder(encode).text_ids if separate else encode
        self.written = [bytes([int(piece[1:-1], 16)]) if kind == BYTE else piece.replace(MARK, " ").encode() for piece, _, kind in self.model.pieces]
        self.checker = sentencepiece.SentencePieceProcessor(model_file=path)

    def encode(self, text: str) -> array:
        if self.model.single_spaces:
            text = text.strip(" ")
        ids = array("I")
        ids.frombytes(self.encode_text(" " + text if self.model.leading_space and text else text))
        return ids

    def decode(self, ids: array) -> str:
        """The text that the ids stand for; bytes that are no UTF-8 become replacement characters."""
        text = b"".join(map(self.written.__getitem__, ids)).decode(errors="replace")
        return text.removeprefix(" ") if self.model.leading_space else text


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    return Codec(path)


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, ids, decoded (the text made of the ids again), parity.

    ``parity`` says whether the SentencePiece library gives the same ids.  Null texts count as empty and have no ids;
    repeated rows are encoded each; an empty table gives no rows.  The model file must be on every machine.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        use, strings = codec(model_path), texts(batch.column(1))
        ids = [use.encode(t) for t in strings]
        same = [a.tolist() == b for a, b in zip(ids, use.checker.encode(strings, num_threads=1))]
        columns = [batch.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array([use.decode(a) for a in ids], pa.string()), pa.array(same)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded", "parity"])

    chosen = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return map_batches(chosen, run, "doc_id long, ids array<int>, decoded string, parity boolean", rows=200)


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of every document under ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names, with what decoding them gives."""
    return encode_texts(read_table(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
