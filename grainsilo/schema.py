"""Column names, schemas and the domain constants the jobs default to."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 columns of the published statistics table, in table order.
OBSERVATION_COLUMNS = [
    "group_id",
    "group_desc",
    "commodity_group_id",
    "commodity_group",
    "geography_id",
    "geography",
    "commodity_id",
    "commodity",
    "attribute_id",
    "attribute",
    "unit_id",
    "unit",
    "year",
    "frequency_id",
    "frequency",
    "period_id",
    "period",
    "amount",
    "released_at",
]

_TYPES = {
    "group_id": T.IntegerType(),
    "commodity_group_id": T.IntegerType(),
    "geography_id": T.LongType(),
    "commodity_id": T.IntegerType(),
    "attribute_id": T.IntegerType(),
    "unit_id": T.IntegerType(),
    "year": T.IntegerType(),
    "frequency_id": T.IntegerType(),
    "period_id": T.IntegerType(),
    "released_at": T.TimestampType(),
}

# Raw statistics as delivered: amount is text.
OBSERVATION_SCHEMA = T.StructType(
    [T.StructField(c, _TYPES.get(c, T.StringType()), True) for c in OBSERVATION_COLUMNS]
)

# The 18 fields of a delivered comma-separated file (the table without released_at).
DELIVERED_FIELDS = OBSERVATION_COLUMNS[:-1]
DELIVERED_SCHEMA = T.StructType(
    [
        T.StructField(c, T.DoubleType() if c == "amount" else _TYPES.get(c, T.StringType()), True)
        for c in DELIVERED_FIELDS
    ]
)

# Columns that identify one statistic; revisions share it and differ in release time.
STATISTIC_KEY = [
    "geography_id",
    "commodity_id",
    "attribute_id",
    "unit_id",
    "year",
    "frequency_id",
    "period_id",
]

# The four feed grains the price, demand and trend analyses study.
MAIN_GRAINS = ("Oats", "Corn", "Barley", "Sorghum")

# Attribute rules: text containing "Production" is production; text containing any of
# these words (case-sensitive) is demand; the first matching rule wins.
PRODUCTION_KEYWORD = "Production"
DEMAND_KEYWORDS = ("Use", "Utilization", "Export", "Feed", "Residual", "Food", "Seed", "Industrial")

# Geography texts and ids of the top of the hierarchy.
NATIONAL_GEOGRAPHY = "United States"
REST_OF_WORLD_GEOGRAPHY = "World less U.S."
WORLD_ID = 1
NATIONAL_ID = 2
REST_OF_WORLD_ID = 3
ANNUAL_FREQUENCY_ID = 1

# Production bands: cut probabilities and labels from low to high.
BAND_PROBABILITIES = (0.33, 0.66)
BAND_LABELS = ("Low", "Medium", "High")

# Columns a production summary needs to be non-null.
PRODUCTION_KEY_COLUMNS = ["commodity_group", "geography", "year", "period", "amount"]

DEFAULT_AS_OF = "2025-12-31"
DEFAULT_SEED = 42
