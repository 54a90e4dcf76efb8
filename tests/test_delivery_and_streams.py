"""Delivered-line parsing against Python's csv module, and streaming jobs with restarts."""

from __future__ import annotations

import csv
import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from grainsilo.operators import latest
from grainsilo.plans.analysis import production_trends_of
from grainsilo.plans.cleaning import clean_table
from grainsilo.plans.delivery import delivery_reconciliation, malformed_lines_by_file
from grainsilo.schema import STATISTIC_KEY
from grainsilo.sources.delivered import classify_lines, csv_scan, parsed_rows
from grainsilo.sources.sinks import published_table
from grainsilo.streaming import jobs, tables
from grainsilo.streaming.trends import TrendsTable

HEADER = ",".join(
    "group_id group_desc commodity_group_id commodity_group geography_id geography commodity_id commodity "
    "attribute_id attribute unit_id unit year frequency_id frequency period_id period amount".split()
)
# Made-up delivered lines, good and deliberately broken.
LINES = [
    HEADER,
    '1,Coarse grains,1,Corn,2,United States,1,Corn,1,Production,2,"1,000 bushels",2020,1,Annual,17,Year,12.5',
    '1,Coarse grains,1,Corn,2,  United States ,1,Corn,7,"Food, seed, and industrial use",2,"1,000 bushels",2020,1,Annual,17,Year,n/a',
    '1,Coarse grains,1,Corn,2,"The ""big"" one",1,Corn,1,Production,2,x,2020,1,Annual,17,Year,',
    "",
    "-- continued on next sheet --",
    "1,Coarse grains,1,Corn,2,United States,1,Corn,1,Production,2,x,2020,1,Annual,17,Year,1,extra",
    "1,Coarse grains,1,Corn,2,United States,1,Corn",
    "1,Coarse grains,x1,Corn,2,United States,1,Corn,1,Production,2,x,2020,1,Annual,17,Year,1",
    '1,Coarse grains,1,Corn,2,"open quote,1,Corn,1,Production,2,x,2020,1,Annual,17,Year,1',
]


def _python_good(lines):
    good = {}
    for no, line in enumerate(lines, start=1):
        if no == 1:
            continue
        fields = next(csv.reader([line]), [])
        if len(fields) != 18:
            continue
        try:
            [int(fields[i - 1]) for i in (1, 3, 5, 7, 9, 11, 13, 14, 16)]
        except ValueError:
            continue
        good[no] = fields
    return good


def test_parse_matches_python_csv(spark):
    rows = [(i, "f.csv", i + 1, dt.datetime(2020, 1, 1), line) for i, line in enumerate(LINES)]
    df = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, delivered_at timestamp, line string")
    parsed = {r.line_no: r for r in parsed_rows(classify_lines(df)).collect()}
    expected = _python_good(LINES)
    assert set(parsed) == set(expected)
    for no, fields in expected.items():
        row = parsed[no]
        assert row.geography == fields[5] and row.attribute == fields[9] and row.unit == fields[11]
    assert parsed[2].amount == 12.5 and parsed[3].amount is None and parsed[4].amount is None
    assert parsed[4].geography == 'The "big" one'


def test_line_counts_add_up(spark, medium):
    df = malformed_lines_by_file(spark, medium)
    assert df.where("lines != header_lines + good_lines + bad_lines").count() == 0


def _split_observations(spark, base, folder, parts=4):
    """Write the statistics as several files, later files holding earlier releases (late rows)."""
    raw = spark.read.parquet(f"{base}/observations.parquet")
    bucket = F.pmod(F.xxhash64(*raw.columns), F.lit(parts))
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part{i}")
        raw.where(bucket == i).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _sorted_rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_stream_latest_survives_restart(spark, small):
    scratch = tempfile.mkdtemp(prefix="run-stream-")
    staged = _split_observations(spark, small, os.path.join(scratch, "staged"))
    watched = os.path.join(scratch, "watched")
    os.makedirs(watched)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for i, path in enumerate(staged):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(path, name), os.path.join(watched, f"{i}-{name}"))
        # Each call is a fresh start from the checkpoint: a stop and restart between files.
        result = jobs.stream_latest_statistics(spark, watched, out, ckpt, max_files=1)
    expected = latest.latest_per_key(clean_table(spark, small))
    assert _sorted_rows(result, latest.LATEST_COLUMNS) == _sorted_rows(expected, latest.LATEST_COLUMNS)
    again = jobs.stream_latest_statistics(spark, watched, out, ckpt, max_files=1)
    assert _sorted_rows(again, latest.LATEST_COLUMNS) == _sorted_rows(expected, latest.LATEST_COLUMNS)


def test_stream_trends_and_volume(spark, small):
    scratch = tempfile.mkdtemp(prefix="run-stream-")
    staged = _split_observations(spark, small, os.path.join(scratch, "staged"), parts=3)
    watched = os.path.join(scratch, "watched")
    os.makedirs(watched)
    for i, path in enumerate(staged):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(path, name), os.path.join(watched, f"{i}-{name}"))
    trends = jobs.stream_production_trends(
        spark, watched, os.path.join(scratch, "rows"), os.path.join(scratch, "trends"), os.path.join(scratch, "c1"),
        rel_err=0.0, max_files=1,
    )
    expected = production_trends_of(clean_table(spark, small), rel_err=0.0)
    cols = ["year", "commodity", "region", "high_count", "low_count"]
    assert _sorted_rows(trends, cols) == _sorted_rows(expected, cols)
    volume = jobs.stream_release_volume(spark, watched, os.path.join(scratch, "vol"), os.path.join(scratch, "c2"), max_files=1)
    raw = spark.read.parquet(f"{small}/observations.parquet")
    assert volume.agg(F.sum("rows")).first()[0] == raw.count()


def test_long_and_inner_quotes_parse(spark):
    line = '1,Coarse grains,1,Corn,2,{},1,Corn,1,Production,2,x,2020,1,Annual,17,Year,1'
    # Made-up fields: very long, full of doubled quotes, and with a quote inside an unwrapped field.
    fields = ['"' + "long, " * 20_000 + '"', '"' + '""' * 10_000 + '"', '5" pipe']
    rows = [(i, "f.csv", i + 2, dt.datetime(2020, 1, 1), line.format(f)) for i, f in enumerate(fields)]
    df = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, delivered_at timestamp, line string")
    parsed = {r.line_no: r.geography for r in parsed_rows(classify_lines(df)).collect()}
    assert parsed == {2: "long, " * 20_000, 3: '"' * 10_000, 4: '5" pipe'}


def test_streams_read_tables_stored_as_folders(spark, small):
    scratch = tempfile.mkdtemp(prefix="run-stream-")
    folder = os.path.join(scratch, "observations.parquet")
    raw = spark.read.parquet(f"{small}/observations.parquet")
    raw.repartition(3).write.parquet(folder)
    for i, path in enumerate((folder, f"{small}/observations.parquet")):
        volume = jobs.stream_release_volume(spark, path, f"{scratch}/volume{i}", f"{scratch}/c{i}")
        assert volume.agg(F.sum("rows")).first()[0] == raw.count()


def test_stream_keeps_rows_a_microsecond_apart(spark, small):
    scratch = tempfile.mkdtemp(prefix="run-stream-")
    clean = clean_table(spark, small)
    row = spark.createDataFrame([clean.first()], clean.schema).withColumn("amount", F.lit("1"))
    later = row.withColumn("released_at", F.timestamp_micros(F.unix_micros("released_at") + 1))
    row.union(later).write.parquet(f"{scratch}/rows")
    assert jobs.stream_latest_statistics(spark, f"{scratch}/rows", f"{scratch}/out", f"{scratch}/c").first().versions == 2


def test_trends_stream_starts_without_production_rows(spark, small):
    scratch = tempfile.mkdtemp(prefix="run-stream-")
    spark.read.parquet(f"{small}/observations.parquet").where("attribute_id < 0").write.parquet(f"{scratch}/rows")
    assert jobs.stream_production_trends(spark, f"{scratch}/rows", f"{scratch}/kept", f"{scratch}/trends", f"{scratch}/c").count() == 0


def test_delivery_reconciliation(spark, small, odd):
    for base in (small, odd):
        published = {}
        for r in clean_table(spark, base).collect():
            published.setdefault(tuple(r[c] for c in STATISTIC_KEY), set()).add(r.amount)
        expected = {}
        lines = classify_lines(spark.read.parquet(f"{base}/source_lines.parquet"))
        for r in parsed_rows(lines).collect():
            amounts = published.get(tuple(r[c] for c in STATISTIC_KEY))
            counts = expected.setdefault(r.file_name, [0, 0, 0, 0])
            counts[0] += 1
            counts[3 if amounts is None else 1 if r.amount in amounts else 2] += 1
        got = {r.file_name: list(r[1:]) for r in delivery_reconciliation(spark, base).collect()}
        assert got == expected


def test_reconciliation_moves_no_texts_of_published_rows(spark, small):
    plan = delivery_reconciliation(spark, small)._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert moved and not [line for line in moved if "commodity_group" in line]


def test_csv_scan_keeps_every_value(spark):
    # Made-up texts that are hard to write as CSV.
    texts = [None, "", "  padded ", "a,b", 'say "x"', "back\\slash", "tab\t", "two\nlines", "carriage\r\nreturn", "Año", '\\"', "'"]
    released = dt.datetime(2020, 1, 2, 3, 4, 5, 678901, tzinfo=dt.timezone.utc)
    folder = tempfile.mkdtemp(prefix="run-csv-")
    for part in range(2):
        with open(f"{folder}/{part}.csv", "w", newline="", encoding="utf-8") as f:
            out = csv.writer(f, quoting=csv.QUOTE_NOTNULL, lineterminator="\n")
            out.writerow(["id", "said", "released_at"])
            out.writerows([i, said, "2020-01-02T03:04:05.678901Z"] for i, said in enumerate(texts))
    got = csv_scan(spark, folder, "id int, said string, released_at timestamp").collect()
    assert sorted((r.id, r.said is None, r.said or "") for r in got) == sorted(2 * [(i, t is None, t or "") for i, t in enumerate(texts)])
    assert {r.released_at.astimezone(dt.timezone.utc) for r in got} == {released}


def test_changes_are_merged_once_a_run(spark, tmp_path, monkeypatch):
    merges = []
    whole = tables.upsert_by_key
    monkeypatch.setattr(tables, "upsert_by_key", lambda *args: merges.append(args[1]) or whole(*args))
    path, key = str(tmp_path), ["k"]
    batches = [[(1, 10.0), (2, 20.0)], [(2, 21.0)], [], [(3, 30.0), (1, None)]]
    make = lambda rows: spark.createDataFrame(rows, "k int, v double")
    schema = make([]).schema
    read = lambda: {r.k: r.v for r in tables.read_keyed_table(spark, path, key, schema).collect()}
    for i, rows in enumerate(batches):
        tables.add_changes(make(rows), path, i)
        tables.add_changes(make(rows), path, i)  # a repeated batch
    assert read() == {1: None, 2: 21.0, 3: 30.0} and not merges
    for _ in range(2):
        tables.merge_changes(spark, path, key, schema, 4)
        assert read() == {1: None, 2: 21.0, 3: 30.0} and len(merges) == 1
    tables.add_changes(make([(2, 22.0), (4, 40.0)]), path, 4)
    assert read() == {1: None, 2: 22.0, 3: 30.0, 4: 40.0}


def test_trends_count_only_new_rows_while_the_cuts_hold(spark, tmp_path):
    # Made-up amounts: three batches alike, then one that is far higher.
    table = TrendsTable(spark, str(tmp_path / "state"), str(tmp_path / "trends"), 0.02)
    seen = []
    for i, shift in enumerate((0, 0, 0, 10_000)):
        batch = spark.range(2000).select(
            F.lit(2000 + i).cast("int").alias("year"), F.lit("Corn").alias("commodity_group"), F.concat(F.lit("area "), F.col("id") % 3).alias("geography"),
            F.lit("Year").alias("period"), ((F.col("id") * 7919 + i) % 2000 + shift).cast("double").alias("amount"),
        )
        for _ in range(2):  # a repeated batch changes nothing
            table.add(batch, i)
        seen += [(r.year, r.geography, r.amount) for r in batch.collect()]
        cuts = spark.read.parquet(str(tmp_path / "state" / "cuts")).where(F.col("batch_id") == i).first()
        assert cuts.since == (0 if i < 3 else 3)
        for cut, p in ((cuts.low_cut, 0.33), (cuts.high_cut, 0.66)):
            assert abs(sum(a <= cut for _, _, a in seen) / len(seen) - p) <= 0.02
        found = {(r.year, r.region): r for r in published_table(spark, str(tmp_path / "trends")).collect()}
        for year, area in {s[:2] for s in seen}:
            own, r = [a for y, g, a in seen if (y, g) == (year, area)], found.pop((year, area))
            assert (r.high_count, r.low_count) == (sum(a > cuts.high_cut for a in own), sum(a <= cuts.low_cut for a in own))
            assert abs(r.avg_production - sum(own) / len(own)) < 1e-6
        assert not found


def test_stream_state_lies_on_disk(spark, small, tmp_path):
    """Only changes of the state go to the checkpoint; a state kept in memory leaves .delta files there."""
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    jobs.stream_release_volume(spark, f"{small}/observations.parquet", f"{tmp_path}/volume", f"{tmp_path}/progress")
    written = {f.suffix for f in (tmp_path / "progress" / "state").rglob("1.*")}
    assert ".changelog" in written and ".delta" not in written
    assert spark.conf.get(provider) == before
