"""Runnable queries: each takes a session and the folder holding the library tables.

Every function reads the whole tables under ``root`` and returns a DataFrame.
Jobs that write take the folder ``out``; a rerun into the same folder replaces
tables there, builds on the catalogue stored there and lets streams resume. Without it they write below
a new run folder inside the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfmark import streaming
from shelfmark.plans import circulation, editions, interest, jobs, operations, reports
from shelfmark.schema import LIBRARY_TABLES
from shelfmark.session import run_dir
from shelfmark.sources import snapshots
from shelfmark.sources.tables import Library


def catalog_search(spark: SparkSession, root: str, genre: str = reports.DEFAULT_GENRE,
                   year: int = reports.DEFAULT_YEAR) -> DataFrame:
    lib = Library(spark, root)
    return reports.catalog_search(lib.book, lib.genre, lib.publisher, genre, year)


def catalog_search_labeled(spark: SparkSession, root: str, genre: str = reports.LABELLED_GENRE,
                           year: int = reports.DEFAULT_YEAR) -> DataFrame:
    lib = Library(spark, root)
    return reports.catalog_search_labeled(lib.book, lib.genre, lib.publisher, genre, year)


def long_loans(spark: SparkSession, root: str) -> DataFrame:
    lib = Library(spark, root)
    return reports.long_loans(lib.book_reader, lib.book, lib.reader)


def project_alias(spark: SparkSession, root: str) -> DataFrame:
    """The long-loans report under its display headings."""
    lib = Library(spark, root)
    return reports.with_headings(reports.long_loans(lib.book_reader, lib.book, lib.reader),
                                 reports.LONG_LOAN_HEADINGS)


def author_stockouts(spark: SparkSession, root: str) -> DataFrame:
    lib = Library(spark, root)
    return reports.author_stockouts(lib.author, lib.book_author, lib.book)


def most_borrowed(spark: SparkSession, root: str) -> DataFrame:
    lib = Library(spark, root)
    return reports.most_borrowed(lib.book_reader, lib.book, lib.publisher)


def stock_vs_average(spark: SparkSession, root: str) -> DataFrame:
    lib = Library(spark, root)
    return reports.stock_vs_average(lib.book, lib.genre, lib.publisher)


def stock_vs_average_by_title(spark: SparkSession, root: str) -> DataFrame:
    lib = Library(spark, root)
    return reports.stock_vs_average_by_title(lib.book, lib.genre, lib.publisher)


# ------------------------------------------------------- relational operations

def group_count(spark: SparkSession, root: str) -> DataFrame:
    return operations.group_count(Library(spark, root).book_reader)


def group_distinct(spark: SparkSession, root: str) -> DataFrame:
    return operations.group_distinct(Library(spark, root).book)


def group_having(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return operations.group_having(Library(spark, root).book_reader, n)


def max_of_counts(spark: SparkSession, root: str) -> DataFrame:
    return operations.max_of_counts(Library(spark, root).book_reader)


def global_average(spark: SparkSession, root: str) -> DataFrame:
    return operations.global_average(Library(spark, root).book)


def window_global_avg(spark: SparkSession, root: str) -> DataFrame:
    return operations.window_global_avg(Library(spark, root).book)


def window_partition_avg(spark: SparkSession, root: str) -> DataFrame:
    return operations.window_partition_avg(Library(spark, root).book)


def sort_multi_key(spark: SparkSession, root: str) -> DataFrame:
    return operations.sort_multi_key(Library(spark, root).book)


def sort_derived(spark: SparkSession, root: str) -> DataFrame:
    return operations.sort_derived(Library(spark, root).book)


def top_with_ties(spark: SparkSession, root: str) -> DataFrame:
    return operations.top_with_ties(Library(spark, root).book)


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    return operations.table_scan(Library(spark, root).reader)


def project_literal(spark: SparkSession, root: str) -> DataFrame:
    return operations.project_literal(Library(spark, root).new_book)


def filter_compare(spark: SparkSession, root: str, genre_id: int = 1, year: int = 2016) -> DataFrame:
    return operations.filter_compare(Library(spark, root).book, genre_id, year)


def filter_null(spark: SparkSession, root: str) -> DataFrame:
    return operations.filter_null(Library(spark, root).book_reader)


def filter_computed(spark: SparkSession, root: str) -> DataFrame:
    return operations.filter_computed(Library(spark, root).book_reader)


def bind_parameters(spark: SparkSession, root: str, genre_name: str = "детектив ", year: int = 2010) -> DataFrame:
    lib = Library(spark, root)
    return operations.bind_parameters(spark, lib.book, lib.genre, genre_name, year)


def case_when(spark: SparkSession, root: str, m: int = 4) -> DataFrame:
    return operations.case_when(Library(spark, root).book, m)


def cte_derived_table(spark: SparkSession, root: str) -> DataFrame:
    lib = Library(spark, root)
    return operations.cte_derived_table(lib.author, lib.book_author, lib.book)


def scalar_subquery(spark: SparkSession, root: str) -> DataFrame:
    return operations.scalar_subquery(Library(spark, root).book)


def join_using(spark: SparkSession, root: str) -> DataFrame:
    lib = Library(spark, root)
    return operations.join_using(lib.book_reader, lib.reader, lib.book)


def join_bridge(spark: SparkSession, root: str) -> DataFrame:
    lib = Library(spark, root)
    return operations.join_bridge(lib.book_author, lib.author, lib.book)


def join_composite(spark: SparkSession, root: str) -> DataFrame:
    lib = Library(spark, root)
    return operations.join_composite(lib.book, lib.new_book)


def join_natural(spark: SparkSession, root: str) -> DataFrame:
    lib = Library(spark, root)
    return operations.join_natural(lib.book, lib.genre, lib.publisher)


def join_left_unmatched(spark: SparkSession, root: str) -> DataFrame:
    lib = Library(spark, root)
    return operations.join_left_unmatched(lib.new_book, lib.book)


def anti_not_in(spark: SparkSession, root: str) -> DataFrame:
    lib = Library(spark, root)
    return operations.anti_not_in(lib.book, lib.book_author)


def semi_in(spark: SparkSession, root: str) -> DataFrame:
    lib = Library(spark, root)
    return operations.semi_in(lib.new_book, lib.book)


def join_aggregate(spark: SparkSession, root: str) -> DataFrame:
    lib = Library(spark, root)
    return operations.join_aggregate(lib.book, lib.book_reader)


def lookup_key(spark: SparkSession, root: str) -> DataFrame:
    lib = Library(spark, root)
    return operations.lookup_key(lib.new_book, lib.publisher)


def union_distinct(spark: SparkSession, root: str) -> DataFrame:
    lib = Library(spark, root)
    return operations.union_distinct(lib.author, lib.reader, lib.publisher)


def union_mixed_types(spark: SparkSession, root: str) -> DataFrame:
    lib = Library(spark, root)
    return operations.union_mixed_types(lib.book, lib.genre)


def except_distinct(spark: SparkSession, root: str) -> DataFrame:
    lib = Library(spark, root)
    return operations.except_distinct(lib.new_book, lib.book, lib.publisher)


def except_nested(spark: SparkSession, root: str) -> DataFrame:
    lib = Library(spark, root)
    return operations.except_nested(lib.new_book, lib.book)


def date_span_days(spark: SparkSession, root: str) -> DataFrame:
    return operations.date_span_days(Library(spark, root).book_reader)


def round_half_away(spark: SparkSession, root: str) -> DataFrame:
    return operations.round_half_away_by_title(Library(spark, root).book)


def abs_value(spark: SparkSession, root: str) -> DataFrame:
    return operations.abs_value(Library(spark, root).book)


def add_subtract(spark: SparkSession, root: str) -> DataFrame:
    lib = Library(spark, root)
    return operations.add_subtract(lib.book, lib.new_book)


def concat_number(spark: SparkSession, root: str) -> DataFrame:
    return operations.concat_number(Library(spark, root).book)


def insert_select(spark: SparkSession, root: str) -> DataFrame:
    lib = Library(spark, root)
    return operations.insert_select(lib.book, lib.new_book, lib.publisher)


def update_from(spark: SparkSession, root: str) -> DataFrame:
    lib = Library(spark, root)
    return operations.update_from(lib.book, lib.new_book)


def update_by_key(spark: SparkSession, root: str) -> DataFrame:
    lib = Library(spark, root)
    return operations.update_by_key(lib.book, lib.new_book)


def append_with_ids(spark: SparkSession, root: str) -> DataFrame:
    lib = Library(spark, root)
    return operations.append_with_ids(lib.book, lib.new_book)


def check_keys(spark: SparkSession, root: str) -> DataFrame:
    lib = Library(spark, root)
    return operations.check_keys({name: lib.table(name) for name in LIBRARY_TABLES})


def batch_existing(spark: SparkSession, root: str) -> DataFrame:
    lib = Library(spark, root)
    return operations.batch_existing(lib.new_book, lib.book, lib.publisher)


def batch_new(spark: SparkSession, root: str) -> DataFrame:
    lib = Library(spark, root)
    return operations.batch_new(lib.new_book, lib.book, lib.publisher)


def delivery_classification(spark: SparkSession, root: str) -> DataFrame:
    lib = Library(spark, root)
    return operations.delivery_classification(lib.new_book, lib.book, lib.publisher)


def before_after(spark: SparkSession, root: str) -> DataFrame:
    lib = Library(spark, root)
    return operations.before_after(lib.book, lib.new_book, lib.publisher)


# ----------------------------------------------------------------- jobs

def _restock(spark: SparkSession, root: str, mode: str, delivery_id: str, out: str | None) -> DataFrame:
    lib = Library(spark, root)
    store = out or run_dir(spark, f"restock_{mode}")
    return jobs.apply_delivery(spark, store, lib.book, lib.publisher, lib.new_book, delivery_id, mode).book


def restock_merge(spark: SparkSession, root: str, delivery_id: str = "new_book", out: str | None = None) -> DataFrame:
    return _restock(spark, root, "merge", delivery_id, out)


def restock_merge_by_edition(spark: SparkSession, root: str, delivery_id: str = "new_book", out: str | None = None) -> DataFrame:
    return _restock(spark, root, "merge_by_edition", delivery_id, out)


def restock_overwrite(spark: SparkSession, root: str, delivery_id: str = "new_book", out: str | None = None) -> DataFrame:
    return _restock(spark, root, "overwrite", delivery_id, out)


def restock_overwrite_by_edition(spark: SparkSession, root: str, delivery_id: str = "new_book", out: str | None = None) -> DataFrame:
    return _restock(spark, root, "overwrite_by_edition", delivery_id, out)


def replace_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return snapshots.replace_table(Library(spark, root).book, f"{out or run_dir(spark, 'replace_table')}/book")


def stage_values(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return jobs.stage_values(Library(spark, root).new_book, f"{out or run_dir(spark, 'stage_values')}/new_book_staging")


def cascade_delete(spark: SparkSession, root: str, publisher_ids: Sequence[int] = (2,), out: str | None = None) -> DataFrame:
    return jobs.cascade_delete(spark, Library(spark, root), list(publisher_ids), out or run_dir(spark, "cascade_delete"))


def loan_date_check(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return jobs.quarantine_loans(Library(spark, root).book_reader, f"{out or run_dir(spark, 'loan_date_check')}/quarantine")


def library_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return jobs.load_library(spark, root, out or run_dir(spark, "library_load")).report


def library_entry(spark: SparkSession, root: str, out: str | None = None,
                  search: tuple[str, int] = (reports.DEFAULT_GENRE, reports.DEFAULT_YEAR),
                  labelled_search: tuple[str, int] = (reports.LABELLED_GENRE, reports.DEFAULT_YEAR)) -> DataFrame:
    return jobs.library_entry(spark, root, out or run_dir(spark, "library_entry"), search, labelled_search).searches


def variant_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return jobs.variant_reports(spark, Library(spark, root), out or run_dir(spark, "variant_reports"))


# -------------------------------------------------------------- streams

def _loan_files(root: str) -> str:
    # A glob that matches the loan table whether it is one file or a folder of parts.
    return f"{root.rstrip('/')}/book_reader.parque[t]"


def loan_stream_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "loan_stream_ingest")
    streaming.run_loan_ingest(streaming.loan_source(spark, _loan_files(root)),
                              f"{out}/loans", f"{out}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/loans")


def loan_counts_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "loan_counts_stream")
    return streaming.run_loan_counts(streaming.loan_source(spark, _loan_files(root)),
                                     f"{out}/counts", f"{out}/_checkpoint")


# ------------------------------------------------------- circulation desk

def overdue_loans(spark: SparkSession, root: str) -> DataFrame:
    lib = Library(spark, root)
    return reports.overdue_loans(lib.book_reader, lib.book, lib.reader)


def reader_activity(spark: SparkSession, root: str) -> DataFrame:
    lib = Library(spark, root)
    return reports.reader_activity(lib.book_reader, lib.reader)


def title_stock(spark: SparkSession, root: str) -> DataFrame:
    return reports.title_stock(Library(spark, root).book)


def peak_loans(spark: SparkSession, root: str) -> DataFrame:
    lib = Library(spark, root)
    return circulation.peak_loans(lib.book_reader, lib.book)


def circulation_history(spark: SparkSession, root: str) -> DataFrame:
    lib = Library(spark, root)
    return circulation.circulation_history(lib.book_reader, lib.book, lib.genre)


def loan_survival(spark: SparkSession, root: str) -> DataFrame:
    lib = Library(spark, root)
    return circulation.loan_survival(lib.book_reader, lib.book, lib.genre)


def monthly_title_readers(spark: SparkSession, root: str, out: str | None = None, load_id: str = "1") -> DataFrame:
    """Add the loans under ``root`` to the sketches stored in ``out`` as load ``load_id``, and report on all of them."""
    lib = Library(spark, root)
    store = f"{out or run_dir(spark, 'monthly_title_readers')}/reader_sketches"
    return interest.monthly_title_readers(interest.add_reader_sketches(spark, store, load_id, lib.book_reader, lib.book))


def reader_recommendations(spark: SparkSession, root: str, day: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    lib = Library(spark, root)
    return interest.reader_recommendations(lib.book_reader, lib.book, lib.reader, day)


# ------------------------------------------------------- catalogue upkeep

def merge_duplicate_editions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return editions.merge_duplicate_editions(Library(spark, root), out or run_dir(spark, "merge_duplicate_editions")).report


def delivery_title_review(spark: SparkSession, root: str) -> DataFrame:
    lib = Library(spark, root)
    return editions.delivery_title_review(lib.new_book, lib.book)
