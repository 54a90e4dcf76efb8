"""Orderings of the rows of one statistic, as comparable structs.

Picking the latest (or earliest) row of each statistic is done with ``max``/``min``
of a struct rather than a window, so Spark aggregates partially on the map side
and a statistic with very many rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def latest_first(released_at: str = "released_at", amount: str = "amount") -> Column:
    """Struct whose ``max`` is the latest row: greatest release, then larger amount, nulls last."""
    return F.struct(
        F.col(released_at).alias("released_at"),
        F.col(amount).isNotNull().alias("has_amount"),
        F.col(amount).alias("amount"),
    )


def earliest_first(released_at: str = "released_at", amount: str = "amount") -> Column:
    """Struct whose ``min`` is the earliest row: least release, then larger amount, nulls last."""
    return F.struct(
        F.col(released_at).alias("released_at"),
        F.col(amount).isNull().alias("no_amount"),
        (-F.col(amount)).alias("neg_amount"),
    )
