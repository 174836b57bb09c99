"""A small hand-made library covering edge cases the generated tables do not pin down.

All names and rows are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from shelfmark.schema import RAW_SCHEMAS
from shelfmark.sources.tables import Library

ROWS = {
    "author": [(1, "Ames"), (2, "Bell"), (3, "Cole"), (4, "Dunn")],
    "genre": [(1, "Crime"), (2, "Verse"), (3, "Myth")],
    "publisher": [(1, "North"), (2, "South"), (3, "West")],
    "reader": [(1, "Ива"), (2, "Юна"), (3, "Zed")],
    "book": [
        (1, "Atlas", 1, 1, 2016, 0), (2, "Beacon", 1, 2, 2018, 3), (3, "Odes", 2, 1, 2019, 4),
        (4, "Odes", 2, 2, 2020, 6), (5, "Cinder", 1, 1, 2018, 2), (6, "Ember", 1, 2, 2015, 0),
        (7, "Drift", None, 1, 2021, 0), (8, "Fable", 1, 1, 2010, None),
    ],
    "book_author": [(1, 1, 1), (2, 1, 2), (3, 6, 1), (4, 2, 1), (5, 2, 3), (6, 3, 3), (7, 8, 3)],
    "book_reader": [
        (1, 1, 1, "2024-01-01", "2024-01-14"), (2, 1, 2, "2024-01-01", "2024-01-15"),
        (3, 2, 1, "2024-02-20", "2024-03-10"), (4, 2, 2, "2024-03-01", None),
        (5, 3, 1, "2024-04-01", "2024-04-01"),
    ],
    "new_book": [
        ("Beacon", "South", 2018, 5), ("Cinder", "West", 2018, 1), ("Odes", "North", 2019, 2),
        ("Odes", "North", 2024, 3), ("Gale", "Nowhere", 2024, 1),
    ],
}


def library(spark: SparkSession, **overrides) -> Library:
    """The mini library as in-memory frames; ``overrides`` replace whole tables' rows."""
    frames = {}
    for name, schema in RAW_SCHEMAS.items():
        frames[name] = spark.createDataFrame(overrides.get(name, ROWS[name]), schema)
    return Library.from_frames(spark, frames)


def write_library(spark: SparkSession, root: str, **overrides) -> str:
    """Write the mini library as Parquet files under ``root``."""
    lib = library(spark, **overrides)
    for name in RAW_SCHEMAS:
        lib.table(name).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)
