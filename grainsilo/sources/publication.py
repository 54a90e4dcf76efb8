"""Several tables published as one version.

Each table is written first, in folders of its own.  Then one small file names the folders of all of them; readers take the
tables from the newest such file.  So they never mix runs, and a run that stops midway changes nothing for them.  A replaced version can
still be read for a retention time.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from grainsilo.sources.sinks import _written, located, remove_written


def _numbers(spark: SparkSession, root: str) -> list[int]:
    fs, files = located(spark, f"{root}/versions/*.json")
    return sorted(int(f.getPath().getName().removesuffix(".json")) for f in fs.globStatus(files) or [])


def _manifest(root: str, version: int) -> str:
    return f"{root}/versions/{version:08d}.json"


def published_versions(spark: SparkSession, root: str) -> dict[int, dict]:
    """What each version under ``root`` holds: ``published_at`` (seconds) and, for each table, its ``folder`` and ``row_count``."""
    found = {}
    for version in _numbers(spark, root):
        fs, path = located(spark, _manifest(root, version))
        stream = fs.open(path)
        try:
            found[version] = json.loads(bytes(stream.readAllBytes()).decode())
        finally:
            stream.close()
    return found


def read_version(spark: SparkSession, root: str, version: int | None = None) -> dict[str, DataFrame]:
    """The tables of a version, by default of the newest one.  Without any version there are none."""
    versions = published_versions(spark, root)
    if version is None and not versions:
        return {}
    tables = versions[max(versions) if version is None else version]["tables"]
    return {name: spark.read.parquet(t["folder"]) for name, t in tables.items()}


def publish_together(spark: SparkSession, root: str, folders: dict[str, str]) -> int:
    """Make the tables in ``folders``, as ``write_version`` wrote them, the next version under ``root``; returns its number, from 1."""
    tables = {name: {"folder": folder, "row_count": spark.read.parquet(folder).count()} for name, folder in folders.items()}
    text = json.dumps({"published_at": time.time(), "tables": tables}).encode()
    fs, draft = located(spark, f"{root}/versions/_draft-{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.write(text)
    stream.close()
    while True:
        # Readers see the file once it has its name.  If another run took the number meanwhile, the next one is tried.
        version = max(_numbers(spark, root), default=0) + 1
        path = _manifest(root, version)
        final = located(spark, path)[1]
        if not fs.exists(final) and fs.rename(draft, final):
            _written.add(path)
            return version


def remove_expired(spark: SparkSession, root: str, seconds: float) -> list[int]:
    """Remove versions that a newer one replaced ``seconds`` ago, except those that other runs wrote; returns their numbers.

    The newest version and tables that a remaining version uses are never removed.
    """
    versions, removed = published_versions(spark, root), []
    numbers = sorted(versions)
    for version, newer in zip(numbers, numbers[1:]):
        if time.time() - versions[newer]["published_at"] >= seconds and remove_written(spark, _manifest(root, version)):
            removed.append(version)
    used = {t["folder"] for v in numbers if v not in removed for t in versions[v]["tables"].values()}
    for folder in {t["folder"] for v in removed for t in versions[v]["tables"].values()} - used:
        remove_written(spark, folder)
    return removed
