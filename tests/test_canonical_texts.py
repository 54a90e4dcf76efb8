"""Texts repaired from ids, and ids without a canonical text."""

from __future__ import annotations

from grainsilo.operators.cleaning import with_canonical_texts
from grainsilo.operators.quality import orphan_ids
from grainsilo.plans.cleaning import clean_table, conformed_observations
from grainsilo.plans.hierarchy import _dimensions
from grainsilo.schema import STATISTIC_KEY
from grainsilo.sources import observations


def test_texts_follow_ids(spark):
    rows = [(1, " CORN", 7, "May"), (1, None, 7, " May "), (2, "own ", 7, "Jun"), (1, "x", 8, None), (2, None, 9, "b"), (2, None, 9, "a")]
    raw = spark.createDataFrame(rows, "c_id int, c string, p_id int, p string")
    names = spark.createDataFrame([(1, "Corn")], "c_id int, c string")
    found = with_canonical_texts(raw, {"c_id": names}, [("p_id", "p")])
    assert found.columns == raw.columns
    key = lambda r: tuple((x is None, x) for x in r)
    want = [(1, "Corn", 7, "May"), (1, "Corn", 7, "May"), (2, "own ", 7, "May"), (1, "Corn", 8, None), (2, None, 9, "a"), (2, None, 9, "a")]
    assert sorted(map(tuple, found.collect()), key=key) == sorted(want, key=key)


def test_rows_of_one_id_do_not_meet_in_one_task(spark, small):
    """A few ids hold all rows: the join for their texts must not gather rows by id, even if the table is large."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        plan = with_canonical_texts(observations(spark, small), {}, [("period_id", "period")])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_every_clean_statistic_is_conformed(spark, small):
    conformed = conformed_observations(spark, small)
    assert clean_table(spark, small).join(conformed, STATISTIC_KEY, "left_anti").count() == 0
    assert conformed.groupBy("commodity_id").agg({"commodity": "count"}).count() == conformed.select("commodity_id", "commodity").distinct().count()


def test_unlisted_ids_are_reported(spark, small):
    raw = observations(spark, small).limit(3).selectExpr("* except (geography_id)", "-5L as geography_id")
    assert ("geography_id", -5, 3) in {tuple(r) for r in orphan_ids(raw, _dimensions(spark, small)).collect()}
