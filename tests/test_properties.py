"""Properties that hold on any input: numbering, totals, coverage, referential integrity."""

import random

import pytest
from pyspark.sql import functions as F

from shelfmark.operators import changes
from shelfmark.operators.keys import cascade_delete, check_keys
from shelfmark.plans import operations
from shelfmark.schema import DELIVERY_ORDER
from shelfmark.sources.tables import Library


def _random_rows(n, seed):
    rng = random.Random(seed)
    titles = ["Alpha", "alpha", "Beta", "Ёж", "Яр", None, "Zeta "]
    return [(i, rng.choice(titles), rng.choice([None, 1990, 2000, 2000, 2024]), rng.randint(-2, 3))
            for i in range(1, n + 1)]


def test_restock_merge_raises_total_stock_by_applied_amounts(spark, data_dir):
    lib = Library(spark, f"{data_dir}/odd")
    result = changes.restock_merge(lib.book, lib.new_book, lib.publisher)
    before = lib.book.agg(F.sum("available_numbers")).first()[0]
    # Matched books whose stock is known gain their lines' amounts; a book whose matching
    # amounts are all NULL becomes NULL and leaves the total; appended rows add theirs.
    delta = changes.delivered_per_key(lib.new_book, changes.TITLE_YEAR)
    matched = lib.book.where(F.col("available_numbers").isNotNull()).join(delta, list(changes.TITLE_YEAR))
    gained = matched.agg(F.sum("_delta")).first()[0] or 0
    lost = matched.where(F.col("_delta").isNull()).agg(F.sum("available_numbers")).first()[0] or 0
    appended = result.appended.agg(F.sum("available_numbers")).first()[0] or 0
    assert result.book.agg(F.sum("available_numbers")).first()[0] == before + gained - lost + appended
    assert result.book.count() == lib.book.count() + result.appended.count()
    ids = result.book.select("book_id")
    assert ids.distinct().count() == ids.count()


def test_appended_ids_are_gapless_above_the_catalogue(spark, data_dir):
    lib = Library(spark, f"{data_dir}/odd")
    appended, _ = changes.new_editions(lib.book, lib.new_book, lib.publisher)
    top = lib.book.agg(F.max("book_id")).first()[0]
    ids = sorted(r.book_id for r in appended.collect())
    assert ids == list(range(top + 1, top + 1 + len(ids)))


def test_appended_ids_follow_delivery_order(spark, data_dir):
    lib = Library(spark, f"{data_dir}/odd")
    numbered = operations.append_with_ids(lib.book, lib.new_book).orderBy("book_id").collect()

    def key(r):
        # Ascending with NULLs first; text compares by its UTF-8 bytes.
        return tuple((0, b"") if v is None else (1, v.encode() if isinstance(v, str) else v)
                     for v in (r[c] for c in DELIVERY_ORDER))

    keys = [key(r) for r in numbered]
    assert keys == sorted(keys)
    assert len(numbered) == lib.new_book.count()


def test_batch_split_partitions_the_distinct_lines(spark, data_dir):
    lib = Library(spark, f"{data_dir}/odd")
    split = changes.split_delivery(lib.new_book, lib.book, lib.publisher)
    existing = {tuple(r) for r in split.existing.collect()}
    new = {tuple(r) for r in split.new.collect()}
    assert existing | new == {tuple(r) for r in lib.new_book.collect()}
    assert not existing & new


def test_cascade_delete_leaves_no_reference_to_removed_rows(spark, data_dir):
    lib = Library(spark, f"{data_dir}/odd")
    kept, removed = cascade_delete(lib.publisher, lib.book, lib.book_author, lib.book_reader, [2, 3])
    gone_books = removed.where(F.col("table_name") == "book").select(F.col("row_id").alias("book_id"))
    assert kept["book"].where(F.col("publisher_id").isin(2, 3)).count() == 0
    assert kept["book_author"].join(gone_books, "book_id").count() == 0
    assert kept["book_reader"].join(gone_books, "book_id").count() == 0
    assert kept["book"].count() + gone_books.count() == lib.book.count()


def test_check_keys_on_clean_tables_is_empty(spark):
    frames = {
        "genre": spark.createDataFrame([(1, "g")], "genre_id long, genre_name string"),
        "publisher": spark.createDataFrame([(1, "p")], "publisher_id long, publisher_name string"),
        "author": spark.createDataFrame([(1, "a")], "author_id long, author_name string"),
        "reader": spark.createDataFrame([(1, "r")], "reader_id long, reader_name string"),
        "book": spark.createDataFrame([(1, "t", 1, None, 2000, 1)],
                                      "book_id long, title string, genre_id long, publisher_id long, "
                                      "year_publication int, available_numbers int"),
        "book_author": spark.createDataFrame([(1, 1, 1)], "book_author_id long, book_id long, author_id long"),
        "book_reader": spark.createDataFrame([(1, 1, None, "2024-01-01", None)],
                                             "book_reader_id long, book_id long, reader_id long, "
                                             "borrow_date string, return_date string"),
    }
    assert check_keys(frames).count() == 0
