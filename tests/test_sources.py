"""Typed reads from text, whole-table replacement and loading."""

import os
import tempfile

from shelfmark.plans import jobs, queries
from shelfmark.plans.jobs import load_library
from shelfmark.schema import LIBRARY_TABLES
from shelfmark.sources.snapshots import replace_table
from shelfmark.sources.tables import read_text_table
from tests.fixture import library, write_library


def test_text_table_with_bom_and_crlf(spark):
    folder = tempfile.mkdtemp(prefix="shelfmark-text-")
    path = f"{folder}/book.csv"
    # A small hand-written export: byte-order mark, Windows line ends, a quoted comma,
    # an empty title and an unparseable year that must become NULL.
    text = ("﻿book_id,title,genre_id,publisher_id,year_publication,available_numbers\r\n"
            "1,\"Ночь, день\",1,2,2019,3\r\n"
            "2,\"\",,2,20x9,0\r\n")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)
    rows = read_text_table(spark, path, "book").orderBy("book_id").collect()
    assert [tuple(r) for r in rows] == [(1, "Ночь, день", 1, 2, 2019, 3), (2, "", None, 2, None, 0)]
    marked = {r.book_id: r.bad for r in read_text_table(spark, path, "book", malformed_col="bad").collect()}
    assert marked[1] is None and "20x9" in marked[2]


def test_load_counts_malformed_records(spark, tmp_path):
    lib = library(spark)
    for name in LIBRARY_TABLES:
        lib.table(name).write.option("header", "true").csv(f"{tmp_path}/text/{name}.csv")
    # Made-up damage: a year that is no number, and a record with a field too many.
    with open(f"{tmp_path}/text/book.csv/part-damaged.csv", "w", encoding="utf-8") as handle:
        handle.write("book_id,title,genre_id,publisher_id,year_publication,available_numbers\n"
                     "901,Shore,1,1,20x9,3\n902,Dunes,1,1,2019,3,9\n903,Reeds,1,1,2019,3\n")
    result = load_library(spark, f"{tmp_path}/text", f"{tmp_path}/tables", fmt="csv")
    assert result.malformed == {name: 2 if name == "book" else 0 for name in LIBRARY_TABLES}
    report = {r.table_name: r.rows_read for r in result.report.collect()}
    assert report["book"] == lib.book.count() + 3


def test_replace_table_replaces_instead_of_appending(spark):
    folder = tempfile.mkdtemp(prefix="shelfmark-replace-")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    replace_table(df, f"{folder}/t")
    again = replace_table(df, f"{folder}/t")
    assert sorted(tuple(r) for r in again.collect()) == [(1, "a"), (2, "b")]
    assert again.schema == df.schema


def test_load_library_from_text_and_parquet_agree(spark):
    raw = write_library(spark, tempfile.mkdtemp(prefix="shelfmark-raw-"), book_reader=[
        (1, 1, 1, "2024-01-01", "2024-01-14"), (1, 1, 1, "2024-01-01", "2024-01-14"),
        (2, 2, 2, "2024-02-30", None)])
    text = tempfile.mkdtemp(prefix="shelfmark-csv-")
    lib = library(spark, book_reader=[(1, 1, 1, "2024-01-01", "2024-01-14"), (1, 1, 1, "2024-01-01", "2024-01-14"),
                                      (2, 2, 2, "2024-02-30", None)])
    for name in ["genre", "publisher", "author", "reader", "book", "book_author", "book_reader", "new_book"]:
        lib.table(name).write.option("header", "true").csv(f"{text}/{name}.csv")
    from_parquet = load_library(spark, raw, tempfile.mkdtemp(prefix="shelfmark-out-"))
    from_text = load_library(spark, text, tempfile.mkdtemp(prefix="shelfmark-out-"), fmt="csv")
    expected = {"book_reader": (3, 2), "book": (8, 8), "new_book": (5, 5)}
    for result in (from_parquet, from_text):
        report = {r.table_name: (r.rows_read, r.rows_written) for r in result.report.collect()}
        assert {k: report[k] for k in expected} == expected
        loans = {r.book_reader_id: r for r in result.tables.book_reader.collect()}
        assert str(loans[1].borrow_date) == "2024-01-01" and loans[2].borrow_date is None
        assert result.tables.book_reader.schema["borrow_date"].dataType.typeName() == "date"


def test_load_reports_the_raw_tables_keys(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    found = jobs.load_library(spark, root, str(tmp_path)).key_problems
    expected = queries.check_keys(spark, root)
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
