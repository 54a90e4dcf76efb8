"""Labels of reviewed URLs against DuckDB, and how well the URL filter judges sites that it has not seen."""

from __future__ import annotations

import os

import duckdb
from pyspark.sql import functions as F

from grainsilo.llm.url_reviews import URL_LABELS_SQL, same_url, url_labels
from grainsilo.llm.urls import UrlFilter


def test_labels(spark, medium):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW url_reviews AS SELECT * FROM read_parquet('{os.path.join(medium, 'url_reviews.parquet')}')")
    want = con.execute(URL_LABELS_SQL).fetchall()
    assert sorted(map(tuple, url_labels(spark, medium).collect())) == sorted(want) and len(want) > 100


def test_one_form_per_page(spark):
    urls = ["HTTP://Host.EX/Path?Q#top", "Host.EX/Path#x", "a://B?C://D", "x#a://B", "", None]
    rows = spark.createDataFrame([(u,) for u in urls], "u string").select(same_url(F.col("u")))
    assert [r[0] for r in rows.collect()] == ["http://host.ex/Path?Q", "Host.EX/Path", "a://b?C://D", "x", "", None]


def test_filter_on_unseen_urls(spark, medium):
    labelled = url_labels(spark, medium).select("url", (F.col("label") == "block").cast("int").alias("label"))
    unseen = F.crc32("url") % 4 == 0
    judged = UrlFilter(labelled.where(~unseen)).judge(labelled.where(unseen), "url").select("label", "_score").collect()
    right = sum((r._score >= 0.5) == (r.label == 1) for r in judged) / len(judged)
    blocked = sum(r.label for r in judged) / len(judged)
    assert right > max(blocked, 1 - blocked) + 0.05
