"""The geography hierarchy: chains of enclosing areas and roll-ups along them.

Chains are resolved by pointer jumping: each round joins every unresolved area
with the area its pointer names and jumps over it, so chains of length L need
about log2(L) rounds, each a distributed join.  Lineage is cut after every round
with a reliable checkpoint.  A round that resolves nothing new proves the rest
lie on or lead into cycles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainsilo.sources.sinks import cut_lineage

PATH_SEPARATOR = " > "


def _unresolved(df: DataFrame) -> int:
    return df.where(~F.col("done")).count()


def geography_paths(geos: DataFrame) -> DataFrame:
    """Per geography: root_id (last listed area reached), depth (steps to it) and path
    (trimmed names from the root down, joined by ' > ').  A chain that revisits an id
    gets null root, depth and path."""
    nodes = geos.select(
        F.col("geography_id").alias("id"), "parent_id", F.trim(F.col("geography")).alias("name")
    )
    listed = nodes.select(F.col("id").alias("parent_id"), F.lit(True).alias("_listed"))
    start = nodes.join(listed, "parent_id", "left")
    has_parent = F.col("_listed").isNotNull()
    state = cut_lineage(
        start.select(
            "id",
            F.when(has_parent, F.col("parent_id")).alias("target"),
            F.when(has_parent, F.lit(1)).otherwise(F.lit(0)).alias("depth"),
            F.col("name").alias("seg"),
            F.when(has_parent, F.lit(None).cast("long")).otherwise(F.col("id")).alias("root_id"),
            (~has_parent).alias("done"),
        )
    )
    remaining = _unresolved(state)
    while remaining:
        hop = state.select(
            F.col("id").alias("target"),
            F.col("target").alias("t_target"),
            F.col("depth").alias("t_depth"),
            F.col("seg").alias("t_seg"),
            F.col("root_id").alias("t_root"),
            F.col("done").alias("t_done"),
        )
        # Resolved areas stay as they are; joining them too would gather them all under one empty key.
        ended = F.col("t_done")
        jumped = state.where(~F.col("done")).join(hop, "target", "left").select(
            "id",
            F.when(~ended, F.col("t_target")).alias("target"),
            (F.col("depth") + F.col("t_depth")).alias("depth"),
            F.concat_ws(PATH_SEPARATOR, F.col("t_seg"), F.col("seg")).alias("seg"),
            F.when(ended, F.col("t_root")).alias("root_id"),
            ended.alias("done"),
        )
        nxt = state.where(F.col("done")).select(*jumped.columns).unionByName(jumped)
        state = cut_lineage(nxt)
        left = _unresolved(state)
        if left == remaining:
            break
        remaining = left
    return state.select(
        F.col("id").alias("geography_id"),
        F.when(F.col("done"), F.col("root_id")).alias("root_id"),
        F.when(F.col("done"), F.col("depth")).cast("int").alias("depth"),
        F.when(F.col("done"), F.col("seg")).alias("path"),
    )


def ancestor_pairs(geos: DataFrame, level: int | None = 2) -> DataFrame:
    """(geography_id, ancestor_id) for every area (of ``level`` if given) and each enclosing
    area: parent, parent's parent and so on.  An unlisted parent id is an ancestor but ends
    the chain; a cycle ends when it returns to an id already on the chain.

    Rows grow by one hop per round, so rounds equal the deepest chain.
    """
    parents = geos.select(F.col("geography_id").alias("ancestor_id"), F.col("parent_id").alias("next_id"))
    start = geos if level is None else geos.where(F.col("level") == level)
    frontier = cut_lineage(
        start.where(F.col("parent_id").isNotNull()).select(
            "geography_id",
            F.col("parent_id").alias("ancestor_id"),
            F.array(F.col("geography_id"), F.col("parent_id")).alias("_seen"),
        )
    )
    found = frontier.select("geography_id", "ancestor_id")
    while frontier.limit(1).count():
        step = frontier.join(parents, "ancestor_id").where(
            F.col("next_id").isNotNull() & ~F.array_contains(F.col("_seen"), F.col("next_id"))
        )
        frontier = cut_lineage(
            step.select(
                "geography_id",
                F.col("next_id").alias("ancestor_id"),
                F.array_append(F.col("_seen"), F.col("next_id")).alias("_seen"),
            )
        )
        found = found.unionByName(frontier.select("geography_id", "ancestor_id"))
    return found


def rollup_to_ancestors(rows: DataFrame, pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Totals of district rows for every enclosing area.

    Rows are first reduced to one row per (district, keys) - the map-side step
    that keeps heavy districts cheap - and only those partial totals are joined to
    the (district, ancestor) pairs.
    """
    per_district = rows.groupBy("geography_id", *keys).agg(
        F.sum("amount").alias("_total"), F.count(F.lit(1)).alias("_rows")
    )
    spread = per_district.join(pairs, "geography_id")
    return spread.groupBy("ancestor_id", *keys).agg(
        F.sum("_total").alias("total"),
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("districts"),
    )
