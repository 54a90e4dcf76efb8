"""Labels of URLs from human reviews: whether the pages they lead to are to be blocked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainsilo.llm.urls import judge_urls
from grainsilo.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def same_url(url: Column) -> Column:
    """One form for texts that name the same page: no fragment, and A-Z in scheme and host in lower case."""
    whole = F.substring_index(url, "#", 1)
    site = F.regexp_extract(whole, r"(?s)^(.*?://[^/?]*)", 1)
    return F.concat(F.translate(site, UPPER, LOWER), F.substring(whole, F.length(site) + 1, F.length(whole)))


def url_labels_of(reviews: DataFrame) -> DataFrame:
    """One row per reviewed URL: url, label (block or allow), reviews, block_share.

    Only the verdicts ``block`` and ``allow`` count; at half of them or more the label is ``block``.
    """
    counted = reviews.where(F.col("verdict").isin("block", "allow")).groupBy(same_url(F.col("url")).alias("url"))
    shares = counted.agg(F.count("*").alias("reviews"), F.avg((F.col("verdict") == "block").cast("int")).alias("block_share"))
    return shares.select("url", F.when(F.col("block_share") >= 0.5, "block").otherwise("allow").alias("label"), "reviews", "block_share")


def url_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The label of every reviewed URL."""
    return url_labels_of(read_table(spark, base_dir, "url_reviews"))


# Sites whose verdict is settled: (verdict, host, path).
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """A verdict for every page's URL: by the rules, else as learnt from reviewed URLs."""
    labelled = url_labels(spark, base_dir).select("url", (F.col("label") == "block").cast("int").alias("label"))
    return judge_urls(read_table(spark, base_dir, "pages"), labelled, RULES)


URL_LABELS_SQL = """
WITH whole AS (SELECT split_part(url, '#', 1) AS url, verdict FROM url_reviews WHERE verdict IN ('block', 'allow')),
cut AS (SELECT *, regexp_extract(url, '^(.*?://[^/?]*)', 1, 's') AS site FROM whole)
SELECT lower(site) || substr(url, length(site) + 1) AS url, CASE WHEN avg((verdict = 'block')::INT) >= 0.5 THEN 'block' ELSE 'allow' END AS label,
       count(*) AS reviews, avg((verdict = 'block')::INT) AS block_share
FROM cut GROUP BY 1
"""
