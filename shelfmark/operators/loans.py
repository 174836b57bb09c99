"""Loan records: one row per loan, parsed dates, counts per book."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.dates import strict_date
from shelfmark.operators.keys import spread_by_key


def distinct_loans(book_reader: DataFrame, *columns: str) -> DataFrame:
    """One row per ``book_reader_id``; rows sharing an id are copies of one loan.

    Only the requested columns are kept, so the de-duplicating shuffle (hashed on
    the uniformly spread loan id) carries as little as possible.
    """
    cols = ["book_reader_id", *[c for c in columns if c != "book_reader_id"]]
    return book_reader.select(*cols).dropDuplicates(["book_reader_id"])


def parse_loan_dates(book_reader: DataFrame) -> DataFrame:
    """Loan dates as DATE; text that is not an exact ``yyyy-MM-dd`` day becomes NULL."""
    return book_reader.withColumns({
        "borrow_date": strict_date("borrow_date"),
        "return_date": strict_date("return_date"),
    })


def typed_loans(book_reader: DataFrame, rows: int | None = None) -> DataFrame:
    """The loans table as loaded: one row per loan with DATE columns. ``rows`` saves counting them."""
    cols = ["book_reader_id", "book_id", "reader_id", "borrow_date", "return_date"]
    loans = spread_by_key(book_reader.select(*cols), "book_reader_id", rows)
    return parse_loan_dates(distinct_loans(loans, *cols)).select(*cols)


def loan_counts(book_reader: DataFrame) -> DataFrame:
    """``book_id, loans``: distinct loans per non-NULL book id, orphans included.

    The count of distinct loan ids is planned as an aggregate on (book, loan)
    followed by a partial count per book, so a book holding a large share of
    all loans is combined map-side and never lands whole in one task.
    """
    return (
        book_reader.where(F.col("book_id").isNotNull())
        .groupBy("book_id")
        .agg(F.count_distinct("book_reader_id").alias("loans"))
    )


def valid_loans(book_reader: DataFrame) -> DataFrame:
    """One row per loan with sound dates, as DATE columns.

    Left out are loans whose borrow date is not a real ``yyyy-MM-dd`` day, whose return date
    holds other text, or that end before they start. A NULL return date is an open loan.
    """
    loans = spread_by_key(book_reader.select("book_reader_id", "book_id", "reader_id", "borrow_date", "return_date"), "book_reader_id")
    typed = loans.select("book_reader_id", "book_id", "reader_id", strict_date("borrow_date").alias("borrow_date"),
                               strict_date("return_date").alias("return_date"), F.col("return_date").isNull().alias("open"))
    sound = typed.where("borrow_date IS NOT NULL AND (open OR return_date >= borrow_date)")
    return sound.drop("open").dropDuplicates(["book_reader_id"])
