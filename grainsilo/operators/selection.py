"""Row selections and rule-based labels over the clean statistics table.

Every selection is a plain ``filter`` on columns, so Catalyst pushes the
comparisons into the Parquet scan of the clean table.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainsilo.schema import (
    DEMAND_KEYWORDS,
    MAIN_GRAINS,
    NATIONAL_GEOGRAPHY,
    PRODUCTION_KEY_COLUMNS,
    PRODUCTION_KEYWORD,
    REST_OF_WORLD_GEOGRAPHY,
)


def filter_in_list(df: DataFrame, column: str, values) -> DataFrame:
    """Keep rows whose ``column`` equals one of ``values`` exactly (case and padding count)."""
    return df.where(F.col(column).isin(list(values)))


def commodity_filter(clean: DataFrame, commodities=MAIN_GRAINS) -> DataFrame:
    """Clean rows of the main grains."""
    return filter_in_list(clean, "commodity", commodities)


def price_series(
    clean: DataFrame,
    commodities=MAIN_GRAINS,
    geography: str = NATIONAL_GEOGRAPHY,
    frequency: str = "Annual",
    keyword: str = "Price",
) -> DataFrame:
    """Annual national price history: (year, commodity, amount), repeats and several price attributes kept.

    The attribute matches when it contains ``keyword`` anywhere (case-sensitive).
    """
    return (
        clean.where(
            F.col("commodity").isin(list(commodities))
            & (F.col("frequency") == frequency)
            & (F.col("geography") == geography)
            & F.col("attribute").contains(keyword)
        )
        .select("year", "commodity", "amount")
        .dropna(how="any")
    )


def production_series(
    clean: DataFrame,
    groups=MAIN_GRAINS,
    excluded_geography: str = REST_OF_WORLD_GEOGRAPHY,
    attribute: str = PRODUCTION_KEYWORD,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Production rows of the main grain groups outside the excluded geography.

    The attribute must equal ``attribute`` exactly, and the grain is matched on
    the commodity group, so products of a grain count under it.  Rows missing any
    column a production summary needs are dropped.  ``extra`` columns are kept beside them.
    """
    return (
        clean.where(
            (F.col("attribute") == attribute)
            & (F.col("geography") != excluded_geography)
            & F.col("commodity_group").isin(list(groups))
        )
        .select(*PRODUCTION_KEY_COLUMNS, *extra)
        .dropna(how="any")
    )


def attribute_category(
    attribute: Column | str,
    production_keyword: str = PRODUCTION_KEYWORD,
    demand_keywords=DEMAND_KEYWORDS,
) -> Column:
    """'Production' if the text contains the production keyword, else 'Demand' if it contains any
    demand keyword (case-sensitive, anywhere), else null."""
    col = F.col(attribute) if isinstance(attribute, str) else attribute
    demand_pattern = "|".join(re.escape(k) for k in demand_keywords)
    return F.when(col.contains(production_keyword), F.lit("Production")).when(
        col.rlike(demand_pattern), F.lit("Demand")
    )


def classify_attributes(clean: DataFrame, commodities=MAIN_GRAINS) -> DataFrame:
    """Main-grain rows labelled Production or Demand; rows matching neither rule are dropped."""
    return (
        commodity_filter(clean, commodities)
        .withColumn("category", attribute_category("attribute"))
        .where(F.col("category").isNotNull())
    )


def first_rows(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a repeatable order: ascending by ``order_by`` (default all columns), nulls first.

    Spark plans this as a top-k: each task keeps its best ``n`` rows and only those
    meet in the final task.
    """
    cols = order_by or df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)
