"""Jobs stopped part-way and started again give the same result as one clean run."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfmark.plans.jobs import apply_delivery
from shelfmark.schema import BOOK_READER_RAW
from shelfmark.sources.snapshots import SnapshotStore
from shelfmark.streaming import (
    compact_loan_counts,
    current_loan_counts,
    loan_source,
    run_loan_ingest,
    start_loan_counts,
)
from tests.fixture import library


def _fresh_dir():
    return tempfile.mkdtemp(prefix="shelfmark-test-")


def test_delivery_is_applied_once_even_when_rerun(spark):
    lib = library(spark)
    root = _fresh_dir()
    first = apply_delivery(spark, root, lib.book, lib.publisher, lib.new_book, "1", "merge")
    again = apply_delivery(spark, root, lib.book, lib.publisher, lib.new_book, "1", "merge")
    assert first.version == again.version == 0
    stock = {r.book_id: r.available_numbers for r in again.book.collect()}
    assert stock[2] == 8 and len(stock) == 9
    assert [tuple(r) for r in again.rejects.collect()] == [("Gale", "Nowhere", 2024, 1)]
    changed = {r.book_id: (r.change, r.before_available, r.after_available) for r in again.changes.collect()}
    assert changed == {2: ("changed", 3, 8), 3: ("changed", 4, 6), 5: ("changed", 2, 3), 9: ("added", None, 3)}


def test_stop_before_commit_restarts_from_prior_snapshot(spark):
    lib = library(spark)
    store = SnapshotStore(spark, f"{_fresh_dir()}/book", base=lib.book)

    def bump(prior):
        return {"table": prior.withColumn("available_numbers", F.col("available_numbers") + 1)}

    def stopped(prior):
        def fail(before, after):
            raise RuntimeError("stopped after writing the table")
        return {**bump(prior), "side": fail}

    with pytest.raises(RuntimeError):
        store.apply("delivery-1", stopped)
    assert store.latest_version() is None
    assert store.apply("delivery-1", bump) == (0, True)
    assert store.apply("delivery-1", bump) == (0, False)
    assert store.apply("delivery-2", bump) == (1, True)
    stock = {r.book_id: r.available_numbers for r in store.read().collect()}
    assert stock[1] == 2 and stock[2] == 5 and stock[8] is None


def test_second_delivery_builds_on_the_first(spark):
    lib = library(spark)
    root = _fresh_dir()
    apply_delivery(spark, root, lib.book, lib.publisher, lib.new_book, "1", "merge")
    extra = spark.createDataFrame([("Beacon", "South", 2018, 1)], lib.new_book.schema)
    second = apply_delivery(spark, root, lib.book, lib.publisher, extra, "2", "merge")
    assert second.version == 1
    assert {r.book_id: r.available_numbers for r in second.book.collect()}[2] == 9


def test_equal_deliveries_count_each_and_a_resent_one_once(spark):
    lib = library(spark)
    root = _fresh_dir()
    # Invented delivery lines; B differs from A only in the edition.
    a = spark.createDataFrame([("Beacon", "South", 2018, 2)], lib.new_book.schema)
    b = spark.createDataFrame([("Beacon", "South", 2018, 5)], lib.new_book.schema)
    start = {r.book_id: r.available_numbers for r in lib.book.collect()}[2]
    runs = [apply_delivery(spark, root, lib.book, lib.publisher, lines, number)
            for number, lines in (("1", a), ("2", b), ("3", a), ("1", a))]
    stocks = [{r.book_id: r.available_numbers for r in run.book.collect()}[2] for run in runs]
    assert stocks == [start + 2, start + 7, start + 9, start + 9]
    assert [run.version for run in runs] == [0, 1, 2, 0]
    assert [run.applied for run in runs] == [True, True, True, False]


def test_deliveries_with_swapped_nulls_are_both_applied(spark):
    lib = library(spark)
    root = _fresh_dir()
    for number, line in enumerate([("Gale", "North", None, 2020), ("Gale", "North", 2020, None)]):
        run = apply_delivery(spark, root, lib.book, lib.publisher, spark.createDataFrame([line], lib.new_book.schema), str(number))
        assert run.applied and run.version == number


# Loan records made up for the stream tests: copies of a loan arrive in different files,
# one date is invalid and one loan has no book.
LOAN_FILES = [
    [(1, 10, 1, "2024-01-01", "2024-01-20"), (2, 10, 2, "2024-01-02", None)],
    [(2, 10, 2, "2024-01-02", None), (3, 11, 1, "2024-02-30", "2024-03-01")],
    [(4, None, 3, "2024-03-01", "2024-03-02"), (1, 10, 1, "2024-01-01", "2024-01-20")],
    [(5, 11, 3, "2024-04-01", None), (5, 11, 3, "2024-04-01", None), (6, 12, 1, "n/a", "")],
]


def _write_loan_file(folder, index, rows):
    table = pa.Table.from_pylist(
        [dict(zip([f.name for f in BOOK_READER_RAW.fields], r)) for r in rows],
        schema=pa.schema([("book_reader_id", pa.int64()), ("book_id", pa.int64()), ("reader_id", pa.int64()),
                          ("borrow_date", pa.string()), ("return_date", pa.string())]))
    pq.write_table(table, os.path.join(folder, f"loans-{index:03d}.parquet"))


def test_loan_ingest_survives_restart(spark):
    base = _fresh_dir()
    source = os.path.join(base, "incoming")
    os.makedirs(source)
    for i, rows in enumerate(LOAN_FILES[:2]):
        _write_loan_file(source, i, rows)
    run_loan_ingest(loan_source(spark, source, max_files_per_trigger=1), f"{base}/loans", f"{base}/cp").awaitTermination()
    assert spark.read.parquet(f"{base}/loans").count() == 3
    for i, rows in enumerate(LOAN_FILES[2:], start=2):
        _write_loan_file(source, i, rows)
    run_loan_ingest(loan_source(spark, source, max_files_per_trigger=1), f"{base}/loans", f"{base}/cp").awaitTermination()
    run_loan_ingest(loan_source(spark, source), f"{base}/loans", f"{base}/cp").awaitTermination()
    out = {r.book_reader_id: r for r in spark.read.parquet(f"{base}/loans").collect()}
    assert sorted(out) == [1, 2, 3, 4, 5, 6]
    assert out[3].borrow_date is None and str(out[3].return_date) == "2024-03-01"
    assert out[6].borrow_date is None and out[6].return_date is None
    assert str(out[1].return_date) == "2024-01-20"


def test_loan_counts_survive_restart(spark):
    base = _fresh_dir()
    source = os.path.join(base, "incoming")
    os.makedirs(source)
    for i, rows in enumerate(LOAN_FILES[:3]):
        _write_loan_file(source, i, rows)
    start_loan_counts(loan_source(spark, source, max_files_per_trigger=1), f"{base}/counts", f"{base}/cp").awaitTermination()
    _write_loan_file(source, 3, LOAN_FILES[3])
    start_loan_counts(loan_source(spark, source), f"{base}/counts", f"{base}/cp").awaitTermination()
    counts = {r.book_id: r.loans for r in current_loan_counts(spark, f"{base}/counts").collect()}
    assert counts == {10: 2, 11: 2, 12: 1}


def test_compacted_counts_equal_the_full_log(spark):
    base = _fresh_dir()
    source = os.path.join(base, "incoming")
    os.makedirs(source)
    for i, rows in enumerate(LOAN_FILES[:2]):
        _write_loan_file(source, i, rows)
    start_loan_counts(loan_source(spark, source, max_files_per_trigger=1), f"{base}/counts", f"{base}/cp").awaitTermination()
    covered = compact_loan_counts(spark, f"{base}/counts")
    assert covered >= 1
    assert compact_loan_counts(spark, f"{base}/counts") == covered
    for i, rows in enumerate(LOAN_FILES[2:], start=2):
        _write_loan_file(source, i, rows)
    start_loan_counts(loan_source(spark, source, max_files_per_trigger=1), f"{base}/counts", f"{base}/cp").awaitTermination()
    counts = {r.book_id: r.loans for r in current_loan_counts(spark, f"{base}/counts").collect()}
    assert counts == {10: 2, 11: 2, 12: 1}
    compact_loan_counts(spark, f"{base}/counts")
    assert {r.book_id: r.loans for r in current_loan_counts(spark, f"{base}/counts").collect()} == counts
