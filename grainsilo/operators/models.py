"""Distributed tree models from ``pyspark.ml``.

All training and scoring runs in MLlib on the cluster: the boosted-tree price
model, the random-forest demand model and the random-forest band classifier.
Every estimator is seeded, and splits are hash-based, so reruns agree.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainsilo.operators.features import frequency_index
from grainsilo.schema import BAND_LABELS
from grainsilo.sources.sinks import cut_lineage, keep, located


def assemble_features(columns: list[str], out: str = "features") -> VectorAssembler:
    """Pack numeric columns, in order, into one vector column."""
    return VectorAssembler(inputCols=list(columns), outputCol=out, handleInvalid="error")


# Rows per training partition: boosting runs a few jobs per round, so small training
# sets train fastest in few partitions, and large ones still spread over many.
ROWS_PER_TRAINING_PARTITION = 500_000


def training_partitions(train: DataFrame) -> DataFrame:
    """Bring a training table to about one partition per ``ROWS_PER_TRAINING_PARTITION`` rows.

    Few partitions can hold many rows: each price of the history, for one, becomes twelve training rows where it lies.
    """
    rows = train.count()
    wanted = max(1, -(-rows // ROWS_PER_TRAINING_PARTITION))
    now = train.rdd.getNumPartitions()
    return train.coalesce(wanted) if wanted < now else train.repartition(wanted) if wanted > now else train


def boosted_regressor(
    train: DataFrame, features: list[str], label: str, rounds: int = 100, seed: int = 42
) -> PipelineModel:
    """Squared-error gradient-boosted trees (depth 6, step 0.3, 256 bins) on ``features``.

    Rows of equal features end in the same leaf of every tree.  For squared errors their mean, weighted by their number, gives
    the same splits and leaves as the rows themselves, so each round reads every combination of features once.
    """
    weighted = train.groupBy(*features).agg(F.avg(label).alias(label), F.count(label).cast("double").alias("_rows"))
    train = training_partitions(cut_lineage(weighted))
    gbt = GBTRegressor(
        featuresCol="features",
        labelCol=label,
        weightCol="_rows",
        predictionCol="prediction",
        lossType="squared",
        maxIter=rounds,
        maxDepth=6,
        stepSize=0.3,
        maxBins=256,
        seed=seed,
    )
    return Pipeline(stages=[assemble_features(features), gbt]).fit(train)


def forest_regressor(
    train: DataFrame, features: list[str], label: str, trees: int = 100, seed: int = 42
) -> PipelineModel:
    """Random-forest regression with Spark's default depth and bins."""
    forest = RandomForestRegressor(
        featuresCol="features", labelCol=label, predictionCol="prediction", numTrees=trees, seed=seed
    )
    return Pipeline(stages=[assemble_features(features), forest]).fit(train)


def band_index(column: str, labels=BAND_LABELS) -> F.Column:
    """Fixed label index of a band (Low 0, Medium 1, High 2), so every split sees the same labels."""
    expr = F.lit(None).cast("double")
    for i, name in reversed(list(enumerate(labels))):
        expr = F.when(F.col(column) == name, F.lit(float(i))).otherwise(expr)
    return expr


def band_name(column: str, labels=BAND_LABELS) -> F.Column:
    """Band label of a predicted index."""
    return F.element_at(F.array(*[F.lit(x) for x in labels]), F.col(column).cast("int") + 1)


class TextFeatures:
    """Numbers for text columns with any number of values: how frequent a value is among the training rows.

    The most frequent value of a column is 0; values not seen in training share the number after the last.  The numbers are tables
    that are joined to the rows, so no list of values has to fit in one place.  Columns added for a column ``c``: ``c_index``, and
    ``c_category``, in which all but the ``most - 1`` most frequent values are one.
    """

    def __init__(self, train: DataFrame, columns: list[str], most: int):
        self.most = most
        self.numbers = {c: keep(frequency_index(train, c, f"{c}_index").select(F.col(c).alias("_value"), f"{c}_index")) for c in columns}
        self.sizes = {c: numbers.count() for c, numbers in self.numbers.items()}

    def transform(self, rows: DataFrame) -> DataFrame:
        for c, numbers in self.numbers.items():
            index = F.coalesce(f"{c}_index", F.lit(float(self.sizes[c])))
            rows = rows.join(numbers, F.col(c) == F.col("_value"), "left").drop("_value").withColumn(f"{c}_index", index)
            rows = rows.withColumn(f"{c}_category", F.least(F.col(f"{c}_index"), F.lit(self.most - 1.0)))
            kind = {"type": "nominal", "name": f"{c}_category", "num_vals": min(self.most, self.sizes[c] + 1)}
            rows = rows.withMetadata(f"{c}_category", {"ml_attr": kind})
        return rows


@dataclass
class TextModel:
    """A fitted model and the text features that it reads."""

    features: TextFeatures
    model: PipelineModel

    def transform(self, rows: DataFrame) -> DataFrame:
        return self.model.transform(self.features.transform(rows))


# Equal training rows of a forest are drawn in this many parts at most.
DRAWS = 20


def forest_classifier(
    train: DataFrame,
    categorical: list[str],
    numeric: list[str],
    label: str,
    trees: int = 100,
    seed: int = 42,
    bins: int = 128,
    classes=BAND_LABELS,
) -> TextModel:
    """A random-forest classifier on text columns, numbered by their frequency in training, and numeric columns.

    A text column may have more values than ``bins`` or than there are rows.  The most frequent values are categories, the
    rest share one; beside it the index enters as a number, by which these are told apart too.

    Rows of equal features and label are trained on as up to ``DRAWS`` rows that share their weight.  Every row counts, each tree still
    draws a sample of its own, and the training set grows with the combinations of features, not with the rows.
    """
    features = TextFeatures(train, categorical, min(bins, train.count()))
    rows = features.transform(train).withMetadata(label, {"ml_attr": {"type": "nominal", "name": label, "vals": list(classes)}})
    forest = RandomForestClassifier(
        featuresCol="features", labelCol=label, predictionCol="prediction", numTrees=trees, seed=seed, maxBins=bins, cacheNodeIds=True,
        weightCol="_weight",
    )
    inputs = [f"{c}_category" for c in categorical] + [f"{c}_index" for c in categorical] + list(numeric)
    # Neighbouring rows that are alike count in the same nodes and bins of all trees, which then stay in the processor's cache.
    counted = rows.groupBy(*inputs, label).agg(F.count("*").alias("_rows"))
    draws = F.least("_rows", F.lit(DRAWS)).cast("int")
    weighted = counted.select(*inputs, label, F.explode(F.array_repeat(F.col("_rows") / draws, draws)).alias("_weight"))
    rows = cut_lineage(weighted.sortWithinPartitions(*inputs))
    return TextModel(features, Pipeline(stages=[assemble_features(inputs), forest]).fit(rows))


def save_model(model: PipelineModel, path: str, **facts: int | str | None) -> str:
    """Save a fitted pipeline as the newest model under ``path``, with facts such as its seed and training rows; returns its folder."""
    folder = f"{path}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    model.write().save(f"{folder}/pipeline")
    # The facts come last: a model without them was not saved whole.
    spark = SparkSession.active()
    spark.createDataFrame([(json.dumps(facts),)], "facts string").coalesce(1).write.parquet(f"{folder}/facts")
    return folder


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, dict] | None:
    """The newest model saved under ``path`` and its facts; None if there is none."""
    fs, done = located(spark, f"{path}/v*/facts/_SUCCESS")
    folders = sorted(f.getPath().getParent().getParent().toString() for f in fs.globStatus(done) or [])
    if not folders:
        return None
    return PipelineModel.load(f"{folders[-1]}/pipeline"), json.loads(spark.read.parquet(f"{folders[-1]}/facts").first().facts)
