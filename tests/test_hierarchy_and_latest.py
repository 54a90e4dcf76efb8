"""Geography chains, roll-ups, latest values and merges against brute force."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from grainsilo.operators import geography, latest
from grainsilo.plans import hierarchy, revisions
from grainsilo.plans.cleaning import clean_table


def test_paths_with_unlisted_parent_and_cycle(spark):
    # Made-up hierarchy: 1 <- 2 <- 3, 4 has an unlisted parent, 5 <-> 6 form a cycle, 7 hangs off it.
    rows = [
        (1, "World", None, 0),
        (2, "  Land", 1, 1),
        (3, "    Shire", 2, 2),
        (4, "Island", 99, 0),
        (5, "A", 6, 1),
        (6, "B", 5, 1),
        (7, "C", 5, 2),
    ]
    geos = spark.createDataFrame(rows, "geography_id long, geography string, parent_id long, level int")
    got = {r.geography_id: (r.root_id, r.depth, r.path) for r in geography.geography_paths(geos).collect()}
    assert got[1] == (1, 0, "World")
    assert got[2] == (1, 1, "World > Land")
    assert got[3] == (1, 2, "World > Land > Shire")
    assert got[4] == (4, 0, "Island")
    assert got[5] == got[6] == got[7] == (None, None, None)


def test_paths_on_table_match_python(spark, medium):
    geos = {r.geography_id: (r.parent_id, r.geography.strip(" ")) for r in spark.read.parquet(f"{medium}/geographies.parquet").collect()}
    got = {r.geography_id: (r.root_id, r.depth, r.path) for r in hierarchy.geography_paths(spark, medium).collect()}
    for gid in geos:
        chain, cur = [gid], gid
        while geos[cur][0] in geos:
            cur = geos[cur][0]
            chain.append(cur)
        names = " > ".join(geos[c][1] for c in reversed(chain))
        assert got[gid] == (chain[-1], len(chain) - 1, names)


def test_rollup_totals_match_python(spark, medium):
    got = {
        (r.ancestor_id, r.commodity_id, r.year, r.unit_id): (round(r.total, 6), r.rows, r.districts)
        for r in hierarchy.geography_rollup(spark, medium).collect()
    }
    geos = {r.geography_id: (r.parent_id, r.level) for r in spark.read.parquet(f"{medium}/geographies.parquet").collect()}
    rows = (
        clean_table(spark, medium)
        .where("attribute = 'Production' AND frequency = 'Annual' AND amount IS NOT NULL")
        .select("geography_id", "commodity_id", "year", "unit_id", "amount")
        .collect()
    )
    expected: dict = {}
    for g, c, y, u, a in rows:
        if g not in geos or geos[g][1] != 2:
            continue
        anc = geos[g][0]
        while anc is not None:
            k = (anc, c, y, u)
            total, n, ds = expected.get(k, (0.0, 0, set()))
            expected[k] = (total + a, n + 1, ds | {g})
            anc = geos[anc][0] if anc in geos else None
    assert set(got) == set(expected)
    for k, (total, n, ds) in expected.items():
        assert got[k][1:] == (n, len(ds))
        assert abs(got[k][0] - total) <= 1e-6 * max(1.0, abs(total))


def _rows(spark, data):
    schema = "geography_id long, commodity_id int, attribute_id int, unit_id int, year int, frequency_id int, period_id int, amount double, released_at timestamp"
    return spark.createDataFrame(data, schema)


def test_merge_is_idempotent_and_matches_latest(spark):
    t = dt.datetime
    key = (1, 1, 1, 1, 2000, 1, 17)
    other = (2, 1, 1, 1, 2000, 1, 17)
    old = [(*key, 1.0, t(2010, 1, 1)), (*key, 2.0, t(2011, 1, 1)), (*other, 5.0, t(2011, 1, 1))]
    new = [(*key, 3.0, t(2024, 6, 1)), (*key, None, t(2024, 6, 1)), (3, 1, 1, 1, 2000, 1, 17, 9.0, t(2025, 1, 1))]
    target = latest.latest_per_key(_rows(spark, old))
    once = latest.merge_latest(target, _rows(spark, new))
    twice = latest.merge_latest(once, _rows(spark, new))
    expected = latest.latest_per_key(_rows(spark, old + new))

    def as_set(df):
        return sorted(tuple(r) for r in df.select(*latest.LATEST_COLUMNS).collect())

    assert as_set(once) == as_set(expected) == as_set(twice)
    row = [r for r in once.collect() if r.geography_id == 1][0]
    assert (row.amount, row.versions) == (3.0, 4)


def test_upsert_equals_latest_of_clean(spark, odd):
    merged = revisions.upsert_latest_statistics(spark, odd)
    direct = latest.latest_per_key(clean_table(spark, odd))
    diff = merged.exceptAll(direct.select(*merged.columns)).count() + direct.select(*merged.columns).exceptAll(merged).count()
    assert diff == 0


def test_revision_history_first_and_last(spark):
    t = dt.datetime
    key = (1, 1, 1, 1, 2000, 1, 17)
    data = [(*key, 1.0, t(2010, 1, 1)), (*key, 4.0, t(2010, 1, 1)), (*key, None, t(2012, 1, 1)), (*key, 2.0, t(2012, 1, 1))]
    row = latest.revision_history(_rows(spark, data)).first()
    assert (row.versions, row.first_amount, row.last_amount) == (4, 4.0, 2.0)
    assert row.first_released_at == t(2010, 1, 1) and row.last_released_at == t(2012, 1, 1)
    assert latest.revision_history(_rows(spark, data[:1])).count() == 0


def test_world_gap_uses_latest_values(spark, medium):
    df = revisions.world_total_consistency(spark, medium)
    assert df.where(F.abs(F.col("gap") - (F.col("world") - F.col("us") - F.col("rest"))) > 1e-6).count() == 0
