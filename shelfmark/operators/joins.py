"""Join helpers that add behaviour to Spark's own joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """``broadcast(df)`` when ``df`` provably holds at most ``max_rows`` rows.

    The bound is checked with a count that stops after ``max_rows + 1`` rows.
    Beyond the bound the frame is returned as it is and the planner picks a
    shuffled join, which AQE may still turn into a broadcast from measured sizes.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def common_columns(left: DataFrame, right: DataFrame) -> list[str]:
    right_names = set(right.columns)
    return [c for c in left.columns if c in right_names]


def natural_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on every column name the two frames share, each shared column kept once."""
    on = common_columns(left, right)
    if not on:
        raise ValueError("natural_join needs at least one shared column name")
    return left.join(right, on, how)


def lowest_id_by_name(dim: DataFrame, name: str, key: str) -> DataFrame:
    """One row per non-NULL ``name`` with the lowest ``key`` registered under it."""
    return dim.where(F.col(name).isNotNull()).groupBy(name).agg(F.min(key).alias(key))


def not_in(df: DataFrame, column: str, values: DataFrame, value_column: str | None = None) -> DataFrame:
    """Rows of ``df`` for which SQL ``column NOT IN (values)`` is true.

    One NULL among the values leaves no row; an empty list keeps every row,
    including rows whose own value is NULL. The membership test is a shuffled
    anti join against the distinct values, and the two counts come from one
    one-row scalar subquery, so nothing about the list is broadcast.
    """
    value_column = value_column or column
    vals = values.select(F.col(value_column).alias("_v"))
    # One scalar subquery yields both counts, so the list is scanned once for them.
    flags = vals.agg(F.struct(F.count(F.lit(1)).alias("n"),
                              F.count_if(F.col("_v").isNull()).alias("nulls"))).scalar()
    present = vals.where(F.col("_v").isNotNull()).distinct()
    kept = df.join(present, df[column] == present["_v"], "left_anti")
    return kept.where((flags["n"] == 0) | ((flags["nulls"] == 0) & F.col(column).isNotNull()))
