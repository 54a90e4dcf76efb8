"""Quality scores of documents by regularised quadratic discriminant analysis.

Each text is reduced to transformed statistics of its characters, words and lines.  Each class gets a
mean and a covariance, shrunk towards the pooled variances, of which the Cholesky factor is kept.  A score is the
posterior of the good class from the difference of the classes' log densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainsilo.llm.common import texts
from grainsilo.sources.tables import read_table

GROUPS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\v\f\r", "\n", ".,;:'\"()-", "!?", "#$%&*+/<=>@[\\]^_`{|}~"]
BLOCK_BYTES = 1 << 20
THRESHOLD = 0.7

_member = np.zeros((256, len(GROUPS) + 1))
for _i, _chars in enumerate(GROUPS):
    _member[list(_chars.encode()), _i] = 1
_member[128:, -1] = 1


def statistics(text: str) -> np.ndarray:
    """Transformed statistics of one whole text; shares are on a square-root scale, sizes on a log scale."""
    data = text.encode()
    counts = np.zeros(256)
    for start in range(0, len(data), BLOCK_BYTES):
        counts += np.bincount(np.frombuffer(data[start : start + BLOCK_BYTES], np.uint8), minlength=256)
    groups = counts @ _member
    words, lines = text.split(), text.split("\n")
    n, size = max(1, len(words)), max(1, len(data))
    letters = max(1.0, groups[0] + groups[1] + groups[-1])
    seen = counts[counts > 0] / size
    return np.array([
        *np.sqrt(groups / size),
        np.sqrt(groups[1] / letters),
        np.log1p(len(words)),
        np.log1p(size / n),
        np.log1p(len(set(words))) - np.log1p(len(words)),
        np.log1p(len(set(lines))) - np.log1p(len(lines)),
        np.log1p(n / len(lines)),
        -float(seen @ np.log(seen)) if len(seen) else 0.0,
        np.sqrt(sum(w[-1:] in ".,;:" for w in words[:-1]) / n),
    ])


WIDTH = len(statistics(""))


def _statistics(column: pa.Array) -> np.ndarray:
    return np.array([statistics(t) for t in texts(column)]).reshape(-1, WIDTH)


@dataclass
class QualityModel:
    """Per class (0, 1): rows, mean and inverse Cholesky factor with its log determinant."""

    rows: list[float]
    means: list[np.ndarray]
    factors: list[np.ndarray]

    def posterior(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1.  Without rows of both classes it is the share of class 1, or a half."""
        if not all(self.rows):
            return np.full(len(x), self.rows[1] / sum(self.rows) if any(self.rows) else 0.5)
        logs = [
            np.log(n) - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1) + np.log(np.diag(f)).sum()
            for n, m, f in zip(self.rows, self.means, self.factors)
        ]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))

    def score(self, text: Column | str) -> Column:
        """Column expression that scores a text column; null texts count as empty."""

        @F.arrow_udf("double")
        def run(column: pa.Array) -> pa.Array:
            return pa.array(self.posterior(_statistics(column)), pa.float64())

        return run(text)


def text_statistics(text: Column | str) -> Column:
    """The statistics of a text column as an array."""

    @F.arrow_udf("array<double>")
    def run(column: pa.Array) -> pa.Array:
        return pa.array(_statistics(column).tolist(), pa.list_(pa.float64()))

    return run(text)


def fit(labelled: DataFrame, statistics_col: str, label_col: str, shrinkage: float = 0.05) -> QualityModel:
    """Fit on all rows with label 0 or 1; only sums of fixed size reach the driver.

    ``shrinkage`` is the weight of the pooled variances in each class's covariance.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 + WIDTH + WIDTH * WIDTH))
        for batch in batches:
            x, y = np.array(batch.column(0).to_pylist()).reshape(-1, WIDTH), batch.column(1).to_numpy(zero_copy_only=False)
            for c in (0, 1):
                own = x[y == c]
                total[c] += np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([0, 1], pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))], ["label", "sums"])

    rows = labelled.where(F.col(label_col).isin(0, 1)).select(statistics_col, F.col(label_col).cast("int"))
    parts = rows.mapInArrow(sums, "label int, sums array<double>").select("label", F.posexplode("sums"))
    total = np.zeros((2, 1 + WIDTH + WIDTH * WIDTH))
    for r in parts.groupBy("label", "pos").agg(F.sum("col").alias("s")).collect():
        total[r.label, r.pos] = r.s
    counts = [float(t[0]) for t in total]
    if not all(counts):
        return QualityModel(counts, [], [])
    means = [t[1 : 1 + WIDTH] / t[0] for t in total]
    spreads = [t[1 + WIDTH :].reshape(WIDTH, WIDTH) / t[0] - np.outer(m, m) for t, m in zip(total, means)]
    pooled = sum(n * np.diag(s) for n, s in zip(counts, spreads)) / sum(counts)
    target = np.diag(np.maximum(pooled, 1e-6))
    return QualityModel(counts, means, [np.linalg.inv(np.linalg.cholesky((1 - shrinkage) * s + shrinkage * target)) for s in spreads])


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of the documents, by their id's CRC-32, never used for learning."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def fit_documents(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the labelled documents outside the held-out quarter.  Rows without text, id or label are allowed."""
    known = labels.where(~held_out()).select(F.col("doc_id").alias("_id"), F.col("quality").alias("_label"))
    measured = docs.select("doc_id", text_statistics("text").alias("_statistics"))
    return fit(measured.join(known, F.col("doc_id") == F.col("_id")), "_statistics", "_label")


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, score, predicted (1 from a score of 0.7 on).

    Null and empty texts are scored like any text; repeated rows are scored each; an empty table gives no rows.
    """
    scored = docs.select("doc_id", held_out().alias("held_out"), fit_documents(docs, labels).score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels outside the held-out quarter."""
    return quality_scores(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
