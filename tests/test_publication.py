"""Tables published together: what readers see after a crash, kept and removed versions; models saved and used again."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from grainsilo.operators import models
from grainsilo.plans import balances, modeling, publish
from grainsilo.plans.cleaning import clean_table
from grainsilo.sources import observations
from grainsilo.sources.publication import publish_together, published_versions, read_version, remove_expired
from grainsilo.sources.sinks import write_version


def _counts(tables):
    return {name: t.count() for name, t in tables.items()}


def test_readers_never_mix_versions(spark, tmp_path):
    root = str(tmp_path)
    assert read_version(spark, root) == {}
    make = lambda n: {name: write_version(spark.range(n), f"{root}/{name}") for name in ("a", "b")}
    assert publish_together(spark, root, make(1)) == 1
    write_version(spark.range(2), f"{root}/a")  # a run that stops before its second table
    assert _counts(read_version(spark, root)) == {"a": 1, "b": 1}
    assert publish_together(spark, root, make(3)) == 2
    assert _counts(read_version(spark, root)) == {"a": 3, "b": 3} and _counts(read_version(spark, root, 1)) == {"a": 1, "b": 1}


def test_only_old_versions_of_this_run_are_removed(spark, tmp_path):
    root = str(tmp_path)
    shared = write_version(spark.range(5), f"{root}/a")
    for n in (1, 2, 3):
        publish_together(spark, root, {"a": shared, "b": write_version(spark.range(n), f"{root}/b")})
    spark.range(9).write.parquet(f"{root}/b/v1-elsewhere")
    assert remove_expired(spark, root, 3600) == []
    assert remove_expired(spark, root, 0) == [1, 2]
    assert _counts(read_version(spark, root)) == {"a": 5, "b": 3} and list(published_versions(spark, root)) == [3]
    assert sorted(p.name for p in (tmp_path / "b").iterdir())[-1] == "v1-elsewhere"


def test_publish_versions(spark, small, tmp_path):
    cutoff = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = publish.publish_versions(spark, small, out_dir=str(tmp_path), price_rounds=1, trees=2).collect()
    assert sorted((r.version, r.table_name) for r in rows) == [(v, t) for v in (1, 2) for t in sorted(publish.TABLES)]
    assert {r.version for r in rows if r.is_current} == {2}
    for r in rows:
        assert read_version(spark, str(tmp_path), r.version)[r.table_name].count() == r.row_count
    whole = {r.version: r.row_count for r in rows if r.table_name == "clean"}
    assert whole[2] == clean_table(spark, small).count() > whole[1] > 0
    assert read_version(spark, str(tmp_path), 1)["clean"].where(F.col("released_at") >= F.lit(cutoff)).count() == 0


def test_publishing_nothing(spark, small, tmp_path):
    publish.publish_tables(observations(spark, small).limit(0), str(tmp_path), price_rounds=1, trees=2)
    assert {name: n for name, n in _counts(read_version(spark, str(tmp_path))).items() if name in publish.TABLES} == dict.fromkeys(publish.TABLES, 0)


def test_forecast_from_a_saved_model(spark, medium, tmp_path):
    clean, saved = clean_table(spark, medium), str(tmp_path)
    with pytest.raises(FileNotFoundError):
        modeling.forecast_from_saved(clean, saved)
    first = modeling.price_model_run(clean, rounds=2, save_to=saved).output
    assert sorted(modeling.forecast_from_saved(clean, saved).collect()) == sorted(first.collect())
    assert models.load_model(spark, saved)[1]["seed"] == 42


def test_missing_use(spark, tmp_path):
    # Made-up balance sheets: use is 8 tenths of production where it is known.
    rows = [(g, 1, 2000 + g, 1, float(10 * g), 8.0 * g if g % 3 else None) for g in range(1, 60)] + [(99, 1, 2000, 1, None, None)]
    sheet = spark.createDataFrame(rows, "geography_id long, commodity_id int, year int, period_id int, production double, domestic_use double")
    found = balances.missing_use_of(sheet, str(tmp_path), trees=5).collect()
    assert sorted(r.geography_id for r in found) == list(range(3, 60, 3))
    assert all(8 <= r.estimated_use <= 8 * 59 for r in found)
    assert sorted(balances.missing_use_of(sheet, str(tmp_path), train=False).collect()) == sorted(found)
    assert models.load_model(spark, str(tmp_path))[1] == {"seed": 42, "training_rows": 40}
    assert balances.missing_use_of(sheet.where("domestic_use is null"), str(tmp_path / "none")).count() == 0
