"""Keep the catalogue free of doubles: merge repeated editions and find titles that only look new."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.joins import bounded_broadcast
from shelfmark.operators.loans import loan_counts
from shelfmark.session import ship_package
from shelfmark.sources.snapshots import replace_table
from shelfmark.sources.tables import Library


@dataclass
class MergedCatalogue:
    """The three tables that a merge writes, and the merged books with what refers to each."""

    book: DataFrame
    book_author: DataFrame
    book_reader: DataFrame
    report: DataFrame


def merge_duplicate_editions(lib: Library, out: str) -> MergedCatalogue:
    """Merge books of equal title, year and publisher name into the one with the lowest id.

    The kept book has its own publisher id, the first known genre in id order and the sum of the
    known stocks. Loans and author links move along; of links that become equal the lowest id stays.
    Books without a title, year or named publisher are never merged. Writes ``book.parquet``,
    ``book_author.parquet`` and ``book_reader.parquet`` below ``out``, which must not be the folder
    that ``lib`` reads. Merging the result again changes nothing.
    """
    columns = lib.book.columns
    names = bounded_broadcast(lib.publisher.select("publisher_id", "publisher_name"))
    keyed = lib.book.join(names, "publisher_id", "left").withColumn(
        "single", F.expr("IF(title IS NULL OR year_publication IS NULL OR publisher_name IS NULL, book_id, NULL)"))
    edition = ["title", "year_publication", "publisher_name", "single"]
    first_genre = F.min(F.when(F.col("genre_id").isNotNull(), F.struct("book_id", "genre_id")))
    grouped = keyed.groupBy(*edition).agg(
        F.min(F.struct("book_id", "publisher_id")).alias("kept"), first_genre["genre_id"].alias("genre_id"),
        F.sum("available_numbers").cast("int").alias("available_numbers"), F.count("*").alias("merged"))
    merged = replace_table(grouped.select("kept.*", "title", "year_publication", "publisher_name", "genre_id", "available_numbers", "merged"), f"{out}/merged")
    book = replace_table(merged.select(*columns), f"{out}/book.parquet")

    doubled = merged.where("merged > 1").select(F.col("book_id").alias("kept_id"), "title", "year_publication", "publisher_name")
    moved = keyed.join(doubled, edition[:3]).where("book_id <> kept_id").select("book_id", "kept_id")
    moved = bounded_broadcast(replace_table(moved, f"{out}/moved"))

    def move(table: DataFrame) -> DataFrame:
        return table.join(moved, "book_id", "left").withColumn("book_id", F.coalesce("kept_id", "book_id")).select(*table.columns)

    links = move(lib.book_author).groupBy("book_id", "author_id").agg(F.min("book_author_id").alias("book_author_id"))
    links = replace_table(links.select(*lib.book_author.columns), f"{out}/book_author.parquet")
    loans = replace_table(move(lib.book_reader), f"{out}/book_reader.parquet")
    report = (merged.join(loan_counts(loans), "book_id", "left")
              .join(links.where("book_id IS NOT NULL").groupBy("book_id").agg(F.count("*").alias("author_links")), "book_id", "left")
              .select(*columns, "merged", F.coalesce("loans", F.lit(0)).alias("loans"), F.coalesce("author_links", F.lit(0)).alias("author_links")))
    return MergedCatalogue(book, links, loans, report)


MERGE_DUPLICATE_EDITIONS_SQL = """
WITH keyed AS (
  SELECT b.*, CASE WHEN title IS NULL OR year_publication IS NULL OR publisher_name IS NULL THEN b.book_id::VARCHAR
    ELSE concat_ws(chr(1), 'edition', title, year_publication, publisher_name) END AS edition
  FROM book b LEFT JOIN publisher p USING (publisher_id)
),
kept AS (SELECT *, min(book_id) OVER (PARTITION BY edition) AS kept_id FROM keyed),
links AS (
  SELECT kept_id, count(DISTINCT coalesce(author_id::VARCHAR, 'none')) AS n FROM book_author JOIN kept USING (book_id) GROUP BY ALL
),
loans AS (SELECT kept_id, count(DISTINCT book_reader_id) AS n FROM book_reader JOIN kept USING (book_id) GROUP BY ALL)
SELECT k.kept_id, any_value(title), arg_min(genre_id, book_id) FILTER (genre_id IS NOT NULL), any_value(publisher_id) FILTER (book_id = k.kept_id),
  any_value(year_publication), sum(available_numbers)::INT, count(*), coalesce(any_value(loans.n), 0), coalesce(any_value(links.n), 0)
FROM kept k LEFT JOIN links ON links.kept_id = k.kept_id LEFT JOIN loans ON loans.kept_id = k.kept_id GROUP BY k.kept_id
"""

# Characters with the Unicode property White_Space.
_WHITE = re.compile("[\t-\r \x85\xa0  -     　]+")


def plain_title(title: str) -> str:
    """A title without differences of case, Unicode form and white space."""
    return _WHITE.sub(" ", unicodedata.normalize("NFC", title.casefold())).strip(" ")


def _with_plain_title(titles: DataFrame) -> DataFrame:
    """Add ``plain``. Spark has no function for folding or normal forms, so Python works on whole batches."""
    ship_package(titles.sparkSession)

    def fold(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(plain_title)

    return titles.withColumn("plain", F.pandas_udf(fold, "string")("title"))


def delivery_title_review(new_book: DataFrame, book: DataFrame) -> DataFrame:
    """Delivered titles that the catalogue lacks, beside catalogued titles that look the same.

    Titles look the same if only case, white space or Unicode form differ. Each distinct title is
    folded once, however many lines or editions carry it.
    """
    delivered = new_book.where("title IS NOT NULL").groupBy("title").agg(F.count("*").alias("lines"))
    catalogued = book.where("title IS NOT NULL").groupBy("title").agg(F.count("*").alias("editions"))
    missing = _with_plain_title(delivered.join(catalogued.select("title"), "title", "left_anti"))
    known = _with_plain_title(catalogued)
    return missing.withColumnRenamed("title", "delivered_title").join(known.withColumnRenamed("title", "catalogued_title"), "plain").select(
        "delivered_title", "catalogued_title", "lines", "editions")
