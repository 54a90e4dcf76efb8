"""Builders of small hand-written statistics tables for tests."""

from __future__ import annotations

import csv
import datetime as dt
import io

from grainsilo.schema import OBSERVATION_SCHEMA

# Made-up rows in the shape the published statistics use; not real figures.
EDGE_ROWS = """year,commodity,commodity_group,geography,frequency,attribute,period,amount
2000,Corn,Corn,"  United States",Annual,Production,Year,90
2000,Corn,Corn,United States,Annual,Production,Year,90
2001,Corn,Corn,United States,Annual,Production,Year,100
2000,Oats,Oats,United States,Annual,Production,Year,10
2001,Oats,Oats,United States,Annual,Production,Year,20
2000,Barley,Barley,United States,Annual,Production,Year,40
2001,Barley,Barley,United States,Annual,Production,Year,50
2000,Corn,Corn,World less U.S.,Annual,Production,Year,5000
2000,Corn,Corn,United States,Annual,Exports,Year,30
2000,Corn,Corn,United States,Monthly,Feed and residual use,Jan,5
2000,Corn,Corn,United States,Annual,Total domestic use,Year,60
2000,Corn,Corn,United States,Annual,Seed Production,Year,1
2000,Corn,Corn,United States,Annual,Prices received,Year,2
2000,Corn,Corn,United States,Monthly,Prices received,Jan,3
2001,Oats,Oats,United States,Annual,Exports,,7
2000,Hay,Hay,United States,Annual,Production,Year,70
"""

RELEASED = dt.datetime(2020, 1, 1)


def observation_rows(spark, text: str = EDGE_ROWS):
    """A 19-column statistics table from short CSV rows; ids and untouched texts get fixed values."""
    records = []
    for r in csv.DictReader(io.StringIO(text)):
        records.append(
            (
                1,
                "Coarse grains",
                1,
                r["commodity_group"],
                2,
                r["geography"],
                1,
                r["commodity"],
                1,
                r["attribute"],
                1,
                "Million bushels",
                int(r["year"]),
                1,
                r["frequency"],
                17,
                r["period"] or None,
                r["amount"],
                RELEASED,
            )
        )
    return spark.createDataFrame(records, OBSERVATION_SCHEMA)
