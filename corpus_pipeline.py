"""Prepare a corpus of documents for training: drop poor texts and copies, cut repeated passages and secrets, pack the rest.

``run(spark, base_dir)`` applies the stages in order to the table ``documents``.  Each stage works on all that the one before kept;
its result is written to the shared checkpoint folder and read again.
"""

from __future__ import annotations

import os
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainsilo.llm.common import store
from grainsilo.llm.packing import described, pack
from grainsilo.llm.passages import repeated_passages, without_spans
from grainsilo.llm.quality import THRESHOLD, fit_documents
from grainsilo.llm.secrets import mask_secrets
from grainsilo.llm.simhash import near_duplicates
from grainsilo.sources.tables import read_table


def _with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with a new text and, where the table has it, its length."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else changed


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier scores 0.7 or more; null texts are scored like empty ones, repeated rows alike."""
    model = fit_documents(docs, read_table(spark, base_dir, "labels"))
    return docs.where(model.score("text") >= THRESHOLD)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id.

    Rows that share an id count as one document, of which any one stays; rows without an id all stay.  Only ids are compared: Spark sends
    the few that go to the documents, not the texts across the network.
    """
    groups = store(near_duplicates(docs).select("doc_id", "component_id"))
    copies = store(groups.where("doc_id <> component_id").select("doc_id").distinct())
    repeated = store(groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    kept = docs.join(copies, "doc_id", "left_anti")
    if not repeated.isEmpty():
        kept = kept.join(repeated, "doc_id", "left_anti").unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return kept.select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the passages of 50 or more words that an earlier document has; those with nothing left are dropped.

    Null, empty and short texts, rows without an id and documents of which nothing is cut stay as they are.
    """
    cuts = next(name for i in count() if (name := f"_cuts{i}") not in docs.columns)
    spans = store(repeated_passages(docs).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias(cuts)))
    marked = docs.join(spans, "doc_id", "left")
    shorter = _with_text(marked, without_spans("text", cuts))
    return shorter.where(F.col(cuts).isNull() | (F.trim("text") != "")).select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with passwords, keys and tokens masked; null and empty texts stay as they are."""
    return _with_text(docs, mask_secrets("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, every source in its proportion.

    Null and empty texts are documents of only the end mark; repeated rows are packed each.
    """
    return described(pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The packed corpus of ``documents`` in ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, base_dir))
    return STAGES[-1][1](spark, docs, base_dir)
