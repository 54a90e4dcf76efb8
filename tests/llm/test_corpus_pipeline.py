"""The pipeline's stages one after the other on a small table and on odd rows."""

from __future__ import annotations

import pytest

import corpus_pipeline
from grainsilo.llm.common import store
from grainsilo.sources.tables import read_table


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_stages(spark, folder, request):
    base = request.getfixturevalue(folder)
    docs = read_table(spark, base, "documents")
    columns, kept = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, base))
        assert docs.columns == columns
        kept.append(docs.count())
    assert kept[0] > kept[1] > kept[2] >= kept[3] == kept[4] > 0.5 * kept[0]
    assert docs.where("n_chars <> length(text)").count() == 0 or folder == "odd"
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, base)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_empty_table_and_clashing_columns(spark, small):
    docs = read_table(spark, small, "documents").limit(50).selectExpr("*", "1 as _spans", "'x' as _cuts0", "2 as component_id", "3 as n")
    for rows in (docs, docs.limit(0)):
        columns, rows = rows.columns, store(rows)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            rows = store(stage(spark, rows, small))
            assert rows.columns == columns
        assert corpus_pipeline.STAGES[-1][1](spark, rows, small).count() >= rows.count()


def test_rows_without_and_with_repeated_ids(spark):
    # Made-up texts: two rows without an id, a copy and a repeated row.
    rows = [(None, "a b c d"), (None, "e f g h"), (1, "i j k l m"), (2, "i j k l m"), (3, "n o p q"), (3, "n o p q")]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "a b c d"), (0, "e f g h"), (1, "i j k l m"), (3, "n o p q")]
