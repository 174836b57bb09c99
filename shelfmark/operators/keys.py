"""Key checks, cascading deletes and generated keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.ordering import dense_positions
from shelfmark.schema import FOREIGN_KEYS, PRIMARY_KEYS

CHECK_COLUMNS = ("table_name", "column_name", "key_value", "problem", "rows")
TASK_ROWS = 500_000


def spread_by_key(df: DataFrame, key: str, rows: int | None = None) -> DataFrame:
    """A large ``df`` dealt by ``key`` into partitions of about ``TASK_ROWS`` rows.

    Grouping by a key that hardly repeats holds every row in memory. Such keys compress
    well, so partitions of a given size in bytes hold ever more of them as a table grows.
    Small tables stay as they are. ``rows`` saves counting them.
    """
    rows = df.count() if rows is None else rows
    return df if rows <= 4 * TASK_ROWS else df.repartition(rows // TASK_ROWS, key)


def duplicate_keys(df: DataFrame, key: str, rows: int | None = None) -> DataFrame:
    """``key_value, rows`` for every key value held by more than one row."""
    return (
        spread_by_key(df.select(F.col(key).alias("key_value")), "key_value", rows)
        .groupBy("key_value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def orphan_keys(child: DataFrame, column: str, parent: DataFrame, key: str, rows: int | None = None) -> DataFrame:
    """``key_value, rows`` for every non-NULL ``column`` value missing from ``parent.key``.

    Child rows are counted per value first, so the anti join sees one row per
    value and a value held by a large share of the child rows costs nothing extra.
    ``rows`` is the number of parent rows, if known.
    """
    counts = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    parents = parent.select(F.col(key).alias("key_value"))
    rows = parent.count() if rows is None else rows
    return spread_by_key(counts, "key_value", rows).join(spread_by_key(parents, "key_value", rows), "key_value", "left_anti")


def check_keys(
    tables: Mapping[str, DataFrame],
    primary_keys: Mapping[str, str] = PRIMARY_KEYS,
    foreign_keys: Iterable[tuple[str, str, str]] = FOREIGN_KEYS,
    rows: Mapping[str, int] | None = None,
) -> DataFrame:
    """Repeated primary keys and orphan foreign keys across ``tables``.

    Columns: ``table_name, column_name, key_value, problem, rows``. NULL foreign
    keys are not orphans. ``rows`` has the tables' numbers of rows where they are known.
    """
    parts, known = [], rows or {name: tables[name].count() for name in primary_keys}
    for table, key in primary_keys.items():
        parts.append(
            duplicate_keys(tables[table], key, known.get(table)).select(
                F.lit(table).alias("table_name"), F.lit(key).alias("column_name"),
                F.col("key_value").cast("long"), F.lit("duplicate").alias("problem"), "rows"))
    for child, column, parent in foreign_keys:
        parts.append(
            orphan_keys(tables[child], column, tables[parent], primary_keys[parent], known.get(parent)).select(
                F.lit(child).alias("table_name"), F.lit(column).alias("column_name"),
                F.col("key_value").cast("long"), F.lit("orphan").alias("problem"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cascade_delete(
    publisher: DataFrame,
    book: DataFrame,
    book_author: DataFrame,
    book_reader: DataFrame,
    publisher_ids: Sequence[int],
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Remove publishers, their editions, and those editions' links and loans.

    Returns the four tables without the removed rows and a listing
    ``table_name, row_id`` of the removed rows (copies of a loan listed once).
    NULL and orphan references are left in place.
    """
    ids = [int(i) for i in publisher_ids]
    gone_publisher = F.col("publisher_id").isin(ids)
    removed_books = book.where(gone_publisher).select("book_id")
    kept = {
        "publisher": publisher.where(~gone_publisher | F.col("publisher_id").isNull()),
        "book": book.where(~gone_publisher | F.col("publisher_id").isNull()),
        "book_author": book_author.join(removed_books, "book_id", "left_anti").select(*book_author.columns),
        "book_reader": book_reader.join(removed_books, "book_id", "left_anti").select(*book_reader.columns),
    }
    removed = (
        publisher.where(gone_publisher).select(F.lit("publisher").alias("table_name"), F.col("publisher_id").alias("row_id"))
        .unionByName(removed_books.select(F.lit("book").alias("table_name"), F.col("book_id").alias("row_id")))
        .unionByName(book_author.join(removed_books, "book_id", "left_semi")
                     .select(F.lit("book_author").alias("table_name"), F.col("book_author_id").alias("row_id")))
        .unionByName(book_reader.join(removed_books, "book_id", "left_semi")
                     .select(F.lit("book_reader").alias("table_name"), F.col("book_reader_id").alias("row_id"))
                     .distinct())
    )
    return kept, removed


def highest_key(df: DataFrame, key: str) -> Column:
    """The greatest ``key`` of ``df`` as a scalar subquery, 0 for an empty table."""
    return df.agg(F.coalesce(F.max(key), F.lit(0)).cast("long")).scalar()


def append_with_ids(
    base: DataFrame,
    rows: DataFrame,
    key: str,
    order: Sequence[str],
) -> DataFrame:
    """Number ``rows`` above ``base``'s highest ``key`` in ``order`` (ascending, NULLs first).

    The i-th row gets ``max(key) + i``; ids run without gaps. The numbering is
    distributed (see :func:`dense_positions`).
    """
    start = highest_key(base, key) + F.lit(1)
    return dense_positions(rows, [F.col(c).asc_nulls_first() for c in order], key, start)
