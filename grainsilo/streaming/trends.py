"""Production trends that stay current without reading all earlier rows again.

The bands of all rows depend on two global cuts.  Each batch leaves a mergeable quantile sketch of its amounts, how often
each amount occurs per year, grain and area, and totals per year, grain and area with the High and Low rows counted against the cuts.
While the merged sketches place the cuts within the allowed error, a batch only adds its own totals.  Only when a cut has
drifted are new ones taken from the sketches and all amounts counted again.

Everything is stored under the id of its batch and depends on earlier batches alone, so a repeated batch gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainsilo.operators.bands import band_of
from grainsilo.operators.ranking import exact_quantiles
from grainsilo.schema import BAND_LABELS, BAND_PROBABILITIES
from grainsilo.sources.sinks import remove_replaced, replace_table
from grainsilo.streaming.tables import path_exists, write_batch_partition

CELL = ["year", "commodity_group", "geography"]
AMOUNTS = "year int, commodity_group string, geography string, amount double, rows long, batch_id long"
SKETCHES = "sketch binary, rows long, batch_id long"
CUTS = "since long, low_cut double, high_cut double, batch_id long"
TOTALS = "year int, commodity_group string, geography string, amount double, rows long, high_count long, low_count long, since long, batch_id long"
# Seconds for which readers can still use a trends table after a newer one has replaced it.
READABLE = 24 * 3600


class TrendsTable:
    """The trends table at ``trends_path`` and, under ``state_path``, what it is made from.

    ``rel_err`` is how far a cut's rank may be from its share of all rows; 0 takes exact cuts after every batch.
    """

    def __init__(self, spark: SparkSession, state_path: str, trends_path: str, rel_err: float = 0.01):
        self.spark, self.state_path, self.trends_path, self.rel_err = spark, state_path, trends_path, rel_err

    def _stored(self, name: str, schema: str, upto: int) -> DataFrame:
        path = f"{self.state_path}/{name}"
        rows = self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)
        return rows.where(F.col("batch_id") <= upto)

    def _store(self, rows: DataFrame, name: str, batch_id: int) -> None:
        write_batch_partition(rows, f"{self.state_path}/{name}", batch_id)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Count the clean production rows of a batch in and publish the table."""
        batch = batch.persist()
        try:
            self._store(batch.groupBy(*CELL, "amount").agg(F.count("*").alias("rows")), "amounts", batch_id)
            if self.rel_err:
                # A sketch's error is about 1.6 / k; a tenth of what is allowed leaves room for cuts that drift.
                size = min(65535, max(200, int(16 / self.rel_err)))
                self._store(batch.agg(F.kll_sketch_agg_double("amount", size).alias("sketch"), F.count("*").alias("rows")), "sketches", batch_id)
        finally:
            batch.unpersist()
        since, low, high = self._cuts(batch_id)
        self._store(self.spark.createDataFrame([(since, low, high)], "since long, low_cut double, high_cut double"), "cuts", batch_id)

        amounts = self._stored("amounts", AMOUNTS, batch_id).where(F.col("batch_id") >= (batch_id if since < batch_id else 0))
        band = band_of(F.col("amount"), F.lit(low), F.lit(high))
        counted = lambda label: F.coalesce(F.sum(F.when(band == label, F.col("rows"))), F.lit(0))
        totals = amounts.groupBy(*CELL).agg(
            F.sum(F.col("amount") * F.col("rows")).alias("amount"), F.sum("rows").alias("rows"),
            counted(BAND_LABELS[2]).alias("high_count"), counted(BAND_LABELS[0]).alias("low_count"),
        )
        self._store(totals.withColumn("since", F.lit(since).cast("long")), "totals", batch_id)
        self.publish(batch_id, since)

    def _cuts(self, batch_id: int) -> tuple[int, float | None, float | None]:
        """The batch since which the cuts hold (this one if they are new), and the cuts."""
        if not self.rel_err:
            return batch_id, *exact_quantiles(self._stored("amounts", AMOUNTS, batch_id), "amount", list(BAND_PROBABILITIES), ["low", "high"], "rows").first()
        merged = self._stored("sketches", SKETCHES, batch_id).where("rows > 0").agg(F.kll_merge_agg_double("sketch").alias("s"), F.count("*").alias("n"))
        before = self._stored("cuts", CUTS, batch_id - 1).where("low_cut is not null").orderBy(F.desc("batch_id")).first()
        if before:
            ranks = merged.select(*[F.kll_sketch_get_rank_double("s", F.lit(c)) for c in (before.low_cut, before.high_cut)]).first()
            if all(abs(rank - p) <= self.rel_err / 2 for rank, p in zip(ranks, BAND_PROBABILITIES)):
                return before.since, before.low_cut, before.high_cut
        found = merged.where("n > 0").select(*[F.kll_sketch_get_quantile_double("s", F.lit(p)) for p in BAND_PROBABILITIES]).first()
        return batch_id, *(found or (None, None))

    def publish(self, batch_id: int, since: int) -> DataFrame:
        """Replace the table by the totals of the batches counted against the present cuts."""
        totals = self._stored("totals", TOTALS, batch_id).where(F.col("since") == since).groupBy(*CELL)
        trends = totals.agg(*[F.sum(c).alias(c) for c in ("amount", "rows", "high_count", "low_count")]).select(
            "year", F.col("commodity_group").alias("commodity"), F.col("geography").alias("region"),
            (F.col("amount") / F.col("rows")).alias("avg_production"), "high_count", "low_count",
        )
        published = replace_table(trends, self.trends_path)
        remove_replaced(self.spark, self.trends_path, READABLE)
        return published
