"""Judge web pages by their URLs: rules for hosts and paths first, else boosted trees on lexical features.

The features are lengths, path depth, shares of digits, entropy, counts of parameters and words, and how often labelled URLs with
the same host suffix are to be blocked.
"""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainsilo.llm.common import texts

# Of at most so many labelled URLs, one half fits the trees; beyond, a share chosen by hash.
TRAINING_ROWS = 200_000
SUFFIXES = (1, 2, 3)

Rule = tuple[str, str, str]  # verdict, host, path


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(_part(url, 1), ascii_uppercase, ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return _part(url, 2)


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)([^?#]*)", group), F.lit(""))


def matching_rule(host_col: Column, path_col: Column, rules: list[Rule]) -> Column:
    """The longest rule, as (verdict, rule), whose host is the URL's or above it and whose path starts the URL's; else null."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host_col == name) | host_col.endswith(f".{name}")) & path_col.startswith(start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(name + start).alias("rule"))).otherwise(found)
    return found


def lexical_features(url: str) -> list[float]:
    """Numbers that describe how a URL is written."""
    _, _, rest = url.partition("://")
    name, tail = re.match(r"([^/?#]*)(.*)", rest, re.DOTALL).groups()
    way, _, query = tail.partition("?")
    counts = np.unique(list(url), return_counts=True)[1] / max(1, len(url))
    return [
        len(url), len(name), len(way), name.count("."), name.count("-"), way.count("/"), len(re.findall(r"[^&]+", query)),
        sum(c.isdigit() for c in url) / max(1, len(url)), sum(c.isdigit() for c in name) / max(1, len(name)),
        float(-(counts * np.log2(counts)).sum()), len(re.findall(r"[^\W\d_]+", url)), float("%" in url), float("@" in name),
    ]


def _features(url: str) -> Column:
    @F.arrow_udf("array<double>")
    def run(urls: pa.Array) -> pa.Array:
        return pa.array([list(map(float, lexical_features(u))) for u in texts(urls)], pa.list_(pa.float64()))

    return run(url)


def _suffix(url: Column, parts: int) -> Column:
    return F.substring_index(host(url), ".", -parts)


class UrlFilter:
    """Boosted trees fitted on labelled URLs (url string, label int: 1 to block).

    The trees are fitted on a bounded sample, with suffix statistics of all labelled URLs outside it, so that they learn how far to trust
    these for a new URL.  URLs are judged with the statistics of all labelled URLs.
    """

    def __init__(self, labelled: DataFrame, rounds: int = 20, depth: int = 4, training_rows: int = TRAINING_ROWS):
        labelled = labelled.where("url is not null and label in (0, 1)").select("url", F.col("label").cast("double").alias("label"))
        counts = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
        self.only = None if len(counts) == 2 else float(max(counts, default=0.0))
        if self.only is not None:
            return
        share = min(1.0, training_rows / sum(counts.values()))
        place = F.pmod(F.xxhash64("url"), F.lit(1_000_000))
        sampled = (place < int(share * 1_000_000)) & (place % 2 == 1)
        self.prior = counts[1.0] / sum(counts.values())
        self.suffixes = self._statistics(labelled)
        inputs = VectorAssembler(inputCols=["_lexical", *(f"_p{n}" for n in SUFFIXES)], outputCol="_x")
        trees = GBTClassifier(featuresCol="_x", labelCol="label", maxIter=rounds, maxDepth=depth, seed=1)
        self.model = Pipeline(stages=[inputs, trees]).fit(self._measured(labelled.where(sampled), "url", self._statistics(labelled.where(~sampled))))

    def _statistics(self, labelled: DataFrame) -> list[DataFrame]:
        """For each length of host suffix, the share of its URLs that are to be blocked."""
        share = (F.sum("label") + self.prior) / (F.count("*") + 1)
        return [labelled.groupBy(_suffix(F.col("url"), n).alias(f"_s{n}")).agg(share.alias(f"_p{n}")) for n in SUFFIXES]

    def _measured(self, df: DataFrame, url_col: str, suffixes: list[DataFrame]) -> DataFrame:
        df = df.withColumn("_lexical", array_to_vector(_features(url_col)))
        for n, known in zip(SUFFIXES, suffixes):
            df = df.withColumn(f"_s{n}", _suffix(F.col(url_col), n)).join(known, f"_s{n}", "left").fillna(self.prior, f"_p{n}").drop(f"_s{n}")
        return df

    def judge(self, df: DataFrame, url_col: str) -> DataFrame:
        """Add ``_score``, the probability that the URL is to be blocked."""
        if self.only is not None:
            return df.withColumn("_score", F.lit(self.only))
        scored = self.model.transform(self._measured(df, url_col, self.suffixes)).withColumn("_score", vector_to_array("probability")[1])
        return scored.select(*df.columns, "_score")


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per row of ``pages``: page_id, host, path, rule (null: none fits), verdict (allow or block), score.

    A null URL, or one without ``://``, has an empty host and path and is judged by the trees.  If all labels are alike, so are
    the trees' verdicts; without labels they allow.
    """
    own = pages.select("page_id", "url").withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    judged = UrlFilter(labelled).judge(own, "url").withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    learnt = F.when(F.col("_score") >= 0.5, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", learnt).alias("verdict"), F.col("_score").alias("score"))
