"""Quality classifier: accuracy on held-out documents, odd rows, missing classes."""

from __future__ import annotations

import zlib

import numpy as np

from grainsilo.llm import quality
from grainsilo.sources.tables import read_table


def test_held_out_accuracy(spark, medium):
    labels = {r.doc_id: r.quality for r in read_table(spark, medium, "labels").collect()}
    rows = quality.document_quality(spark, medium).collect()
    assert len(rows) == read_table(spark, medium, "documents").count()
    judged = []
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7)
        if r.held_out and r.doc_id in labels:
            judged.append(r.predicted == labels[r.doc_id])
    assert len(judged) > 50 and np.mean(judged) > 0.95


def test_odd_rows(spark):
    rows = [(None, "a b", 1), (1, None, 2), (1, "", 2), (2, "word " * 20000, None), (3, "\x00\n\n", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 0), (2, None, 0), (None, 0, 1)], "doc_id long, quality int, toxic int")
    scores = [r.score for r in quality.quality_scores(docs, labels).collect()]
    assert scores == [1.0] * len(rows)
    assert [r.score for r in quality.quality_scores(docs, labels.limit(0)).collect()] == [0.5] * len(rows)
    both = labels.union(spark.createDataFrame([(3, 0, 0)], labels.schema))
    assert all(0 <= r.score <= 1 for r in quality.quality_scores(docs, both).collect())
    assert quality.quality_scores(docs.limit(0), both).count() == 0


def test_statistics_do_not_depend_on_blocks(monkeypatch):
    text = "Some Words, in lines.\nÄ 12\n" * 50
    whole = quality.statistics(text)
    monkeypatch.setattr(quality, "BLOCK_BYTES", 13)
    assert np.allclose(quality.statistics(text), whole)
