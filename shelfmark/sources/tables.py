"""Typed reads of the library tables.

Every table is read with its declared schema, never an inferred one, so that a
file with a drifting type fails loudly instead of changing a report's types.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from shelfmark.schema import LIBRARY_TABLES, RAW_SCHEMAS


# Never matches real text: only fields the CSV parser sees as absent become NULL.
NO_NULL_TEXT = "\u0000"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               schemas: dict[str, StructType] = RAW_SCHEMAS) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(schemas[name]).parquet(table_path(root, name))


def read_text_table(spark: SparkSession, path: str, name: str, header: bool = True,
                    malformed_col: str | None = None, multi_line: bool = False) -> DataFrame:
    """Read one table from UTF-8 CSV text (with or without a BOM) with its declared schema.

    An unquoted empty field is NULL and a quoted empty field (``""``) is empty
    text, so both survive a round trip through Spark's CSV writer. Values that
    do not fit their column type become NULL rather than failing the load.
    ``malformed_col`` adds a column with the text of each record that has such a
    value or the wrong number of fields, and NULL for the others.
    A header that does not name the table's columns in their order stops the read.
    Records are one per line, which keeps large files splittable. With ``multi_line``,
    quoted text may hold line breaks, and each file is read by one task.
    """
    schema = RAW_SCHEMAS[name]
    if malformed_col:
        schema = StructType([*schema.fields, StructField(malformed_col, StringType())])
    return (
        spark.read.schema(schema)
        .option("columnNameOfCorruptRecord", malformed_col or "_corrupt_record")
        .option("header", str(header).lower())
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
        .option("multiLine", str(multi_line).lower())
        .option("enforceSchema", "false")
        .option("nullValue", NO_NULL_TEXT)
        .option("emptyValue", "")
        .csv(path)
    )


@dataclass
class Library:
    """The library tables of one folder, read lazily and once each.

    Reports that run on one ``Library`` instance share one listing of the files,
    so they all see the same snapshot of the tables. ``schemas`` defaults to the
    raw tables; pass ``LOADED_SCHEMAS`` for tables written by the library load.
    """

    spark: SparkSession
    root: str
    schemas: dict[str, StructType] = field(default_factory=lambda: dict(RAW_SCHEMAS))
    _frames: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name, self.schemas)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in LIBRARY_TABLES:
            return self.table(name)
        raise AttributeError(name)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Library":
        lib = cls(spark, "<frames>")
        lib._frames.update(frames)
        return lib
