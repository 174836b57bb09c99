"""Relational operations of the library, one plan each over the raw tables.

These are the building blocks the reports are made of, exposed on their own so
that each can be run, checked and timed: grouping, windows, sorts, filters,
joins, set operations, scalar functions and the batch changes to the
catalogue. Each ``*_SQL`` constant states the same result in DuckDB SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.dates import inclusive_days, strict_date
from shelfmark.functions.labels import ABOVE, NONE_MARKER, deviation_label, signed_label
from shelfmark.functions.numbers import exact_mean, round_half_away
from shelfmark.operators import changes
from shelfmark.operators.joins import bounded_broadcast, natural_join, not_in
from shelfmark.operators.keys import append_with_ids as number_above
from shelfmark.operators.keys import check_keys as key_problems
from shelfmark.operators.loans import distinct_loans, loan_counts
from shelfmark.operators.ordering import dense_positions
from shelfmark.operators.ordering import top_with_ties as ties_at_max
from shelfmark.plans.sql_common import LOANS_CTE, ROUNDED_MEAN_CTE
from shelfmark.schema import DELIVERY_ORDER

NULLS_FIRST_DELIVERY = ("title NULLS FIRST, publisher_name NULLS FIRST, "
                        "year_publication NULLS FIRST, amount NULLS FIRST")


def _rounded_mean(book: DataFrame):
    return book.agg(
        round_half_away(exact_mean(F.sum("available_numbers"), F.count("available_numbers"))).cast("long")
    ).scalar()


# ---------------------------------------------------------------- grouping

def group_count(book_reader: DataFrame) -> DataFrame:
    """Loans per book id; NULL book id is one group that counts 0."""
    counted = F.when(F.col("book_id").isNotNull(), F.col("book_reader_id"))
    return book_reader.groupBy("book_id").agg(F.count_distinct(counted).alias("loans"))


GROUP_COUNT_SQL = """
SELECT book_id, count(DISTINCT CASE WHEN book_id IS NOT NULL THEN book_reader_id END) AS loans
FROM book_reader GROUP BY book_id
"""


def group_distinct(book: DataFrame) -> DataFrame:
    """The distinct titles of the catalogue, NULL counting as one value."""
    return book.select("title").distinct()


GROUP_DISTINCT_SQL = "SELECT DISTINCT title FROM book"


def group_having(book_reader: DataFrame, n: int = 20) -> DataFrame:
    """Book ids (orphans included) with at least ``n`` loans."""
    return loan_counts(book_reader).where(F.col("loans") >= n)


GROUP_HAVING_SQL = """
SELECT book_id, count(DISTINCT book_reader_id) AS loans FROM book_reader
WHERE book_id IS NOT NULL GROUP BY book_id HAVING count(DISTINCT book_reader_id) >= 20
"""


def max_of_counts(book_reader: DataFrame) -> DataFrame:
    """One row: the highest loan count of any book id, NULL when no loan has one."""
    return loan_counts(book_reader).agg(F.max("loans").alias("max_loans"))


MAX_OF_COUNTS_SQL = """
SELECT max(loans) AS max_loans FROM (
  SELECT book_id, count(DISTINCT book_reader_id) AS loans FROM book_reader
  WHERE book_id IS NOT NULL GROUP BY book_id) t
"""


def global_average(book: DataFrame) -> DataFrame:
    """One row: the mean of the known stock over the whole catalogue."""
    return book.agg(F.avg("available_numbers").alias("avg_stock"))


GLOBAL_AVERAGE_SQL = "SELECT avg(available_numbers)::DOUBLE AS avg_stock FROM book"


# ----------------------------------------------------------------- windows

def window_global_avg(book: DataFrame) -> DataFrame:
    """Each book with the catalogue-wide mean stock beside it.

    The mean is a one-row scalar subquery rather than ``avg() OVER ()``, which
    would move every book into a single task.
    """
    mean = book.agg(F.avg("available_numbers")).scalar()
    return book.select("book_id", "available_numbers", mean.alias("avg_stock"))


WINDOW_GLOBAL_AVG_SQL = """
SELECT book_id, available_numbers, (avg(available_numbers) OVER ())::DOUBLE AS avg_stock FROM book
"""


def window_partition_avg(book: DataFrame) -> DataFrame:
    """Each book with the mean stock of its title's editions (NULL titles are one group).

    The per-title mean is aggregated (map-side combined) and joined back on a
    null-safe title key, instead of a window that would put all editions of a
    popular title into one task.
    """
    means = book.groupBy("title").agg(F.avg("available_numbers").alias("title_avg_stock"))
    books = book.select("book_id", "title")
    joined = books.join(means, books["title"].eqNullSafe(means["title"]))
    return joined.select("book_id", books["title"], "title_avg_stock")


WINDOW_PARTITION_AVG_SQL = """
SELECT book_id, title, (avg(available_numbers) OVER (PARTITION BY title))::DOUBLE AS title_avg_stock FROM book
"""


# ------------------------------------------------------------------- sorts

def _in_position_order(df: DataFrame) -> DataFrame:
    # dense_positions keeps range partitions in order, so sorting inside each
    # partition yields global position order without another shuffle.
    return df.sortWithinPartitions("position")


def sort_multi_key(book: DataFrame) -> DataFrame:
    """Every edition's place: newest first (NULL year last), then title, then id."""
    order = [F.col("year_publication").desc_nulls_last(), F.col("title").asc_nulls_first(),
             F.col("book_id").asc()]
    ranked = dense_positions(book.select("book_id", "title", "year_publication"), order)
    return _in_position_order(ranked.select("book_id", "position"))


SORT_MULTI_KEY_SQL = """
SELECT book_id, row_number() OVER (ORDER BY year_publication DESC NULLS LAST, title ASC NULLS FIRST, book_id) AS position
FROM book ORDER BY position
"""


def case_when(book: DataFrame, m: int = 4) -> DataFrame:
    """Each book's stock labelled against the whole number ``m``."""
    return book.select("book_id", deviation_label(F.col("available_numbers"), F.lit(m)).alias("deviation"))


def _deviation_sql(m: str) -> str:
    return (f"CASE WHEN available_numbers = {m} THEN 'равно среднему' "
            f"WHEN available_numbers > {m} THEN 'больше на ' || CAST(available_numbers - {m} AS VARCHAR) || '.0' "
            f"WHEN available_numbers < {m} THEN 'меньше на ' || CAST({m} - available_numbers AS VARCHAR) || '.0' END")


CASE_WHEN_SQL = f"SELECT book_id, {_deviation_sql('4')} AS deviation FROM book"


def sort_derived(book: DataFrame, m: int = 4) -> DataFrame:
    """Every book's place by title, then its stock label as text, then id."""
    labelled = book.select("book_id", "title",
                           deviation_label(F.col("available_numbers"), F.lit(m)).alias("deviation"))
    order = [F.col("title").asc_nulls_first(), F.col("deviation").asc_nulls_first(), F.col("book_id").asc()]
    return _in_position_order(dense_positions(labelled, order).select("book_id", "deviation", "position"))


SORT_DERIVED_SQL = f"""
SELECT book_id, deviation, row_number() OVER (ORDER BY title ASC NULLS FIRST, deviation ASC NULLS FIRST, book_id) AS position
FROM (SELECT book_id, title, {_deviation_sql('4')} AS deviation FROM book) t
"""


def top_with_ties(book: DataFrame) -> DataFrame:
    """Every edition with the greatest known stock; all ties kept."""
    return ties_at_max(book.select("book_id", "available_numbers"), "available_numbers")


TOP_WITH_TIES_SQL = """
SELECT book_id, available_numbers FROM book WHERE available_numbers = (SELECT max(available_numbers) FROM book)
"""


# ------------------------------------------------------ scans and filters

def table_scan(reader: DataFrame) -> DataFrame:
    """Every reader row as stored."""
    return reader.select("reader_id", "reader_name")


TABLE_SCAN_SQL = "SELECT reader_id, reader_name FROM reader"


def project_literal(new_book: DataFrame) -> DataFrame:
    """Delivery lines shaped as book rows, with a typed NULL genre."""
    return new_book.select("title", F.lit(None).cast("long").alias("genre_id"), "publisher_name",
                           "year_publication", F.col("amount").alias("available_numbers"))


PROJECT_LITERAL_SQL = """
SELECT title, NULL::BIGINT AS genre_id, publisher_name, year_publication, amount AS available_numbers FROM new_book
"""


def filter_compare(book: DataFrame, genre_id: int = 1, year: int = 2016) -> DataFrame:
    """Books of genre ``genre_id`` published strictly after ``year``."""
    return book.where((F.col("genre_id") == genre_id) & (F.col("year_publication") > year)) \
        .select("book_id", "title", "year_publication")


FILTER_COMPARE_SQL = "SELECT book_id, title, year_publication FROM book WHERE genre_id = 1 AND year_publication > 2016"


def filter_null(book_reader: DataFrame) -> DataFrame:
    """Open loans: no return date text at all (any text, even invalid, is a return)."""
    open_rows = book_reader.where(F.col("return_date").isNull())
    return distinct_loans(open_rows, "book_id", "reader_id", "borrow_date")


FILTER_NULL_SQL = """
SELECT DISTINCT book_reader_id, book_id, reader_id, borrow_date FROM book_reader WHERE return_date IS NULL
"""


def _loan_days(book_reader: DataFrame) -> DataFrame:
    days = inclusive_days(strict_date("borrow_date"), strict_date("return_date"))
    return book_reader.select("book_reader_id", "book_id", "reader_id", days.alias("days"))


def filter_computed(book_reader: DataFrame, min_days: int = 14) -> DataFrame:
    """Loans longer than ``min_days`` days counting both end days; no join."""
    return _loan_days(book_reader).where(F.col("days") > min_days).dropDuplicates(["book_reader_id"])


FILTER_COMPUTED_SQL = f"""
WITH {LOANS_CTE}
SELECT book_reader_id, book_id, reader_id, CAST(date_diff('day', borrow_date, return_date) + 1 AS INTEGER) AS days
FROM loans WHERE date_diff('day', borrow_date, return_date) + 1 > 14
"""


def bind_parameters(spark: SparkSession, book: DataFrame, genre: DataFrame,
                    genre_name: str = "детектив ", year: int = 2010) -> DataFrame:
    """Catalogue search in SQL whose genre name and year are bound parameters.

    The values travel as typed parameters, never as SQL text, so quotes or any
    other characters in the name are matched literally.
    """
    return spark.sql(
        "SELECT b.book_id, b.title, b.year_publication FROM {book} b JOIN {genre} g ON b.genre_id = g.genre_id "
        "WHERE g.genre_name = :genre_name AND b.year_publication > :year",
        args={"genre_name": genre_name, "year": year}, book=book, genre=genre)


BIND_PARAMETERS_SQL = """
SELECT b.book_id, b.title, b.year_publication FROM book b JOIN genre g ON b.genre_id = g.genre_id
WHERE g.genre_name = 'детектив ' AND b.year_publication > 2010
"""


def cte_derived_table(author: DataFrame, book_author: DataFrame, book: DataFrame) -> DataFrame:
    """Distinct names of authors linked to at least one out-of-stock edition."""
    empty = book.where(F.col("available_numbers") == 0).select("book_id")
    ids = book_author.select("book_id", "author_id").join(empty, "book_id").select("author_id").distinct()
    return ids.join(author.select("author_id", "author_name"), "author_id").select("author_name").distinct()


CTE_DERIVED_TABLE_SQL = """
WITH empty_links AS (
  SELECT ba.author_id FROM book_author ba JOIN book b ON ba.book_id = b.book_id WHERE b.available_numbers = 0
)
SELECT DISTINCT a.author_name FROM empty_links e JOIN author a ON e.author_id = a.author_id
"""


def scalar_subquery(book: DataFrame) -> DataFrame:
    """Books whose stock exceeds the rounded catalogue mean."""
    return book.where(F.col("available_numbers") > _rounded_mean(book)).select("book_id", "available_numbers")


SCALAR_SUBQUERY_SQL = f"""
WITH {ROUNDED_MEAN_CTE}
SELECT book_id, available_numbers FROM book, mean WHERE available_numbers > m
"""


# ------------------------------------------------------------------ joins

def join_using(book_reader: DataFrame, reader: DataFrame, book: DataFrame) -> DataFrame:
    """Loans with the edition's title and the reader's name."""
    loans = distinct_loans(book_reader, "book_id", "reader_id")
    return (loans.join(reader.select("reader_id", "reader_name"), "reader_id")
            .join(book.select("book_id", "title"), "book_id")
            .select("book_reader_id", "title", "reader_name"))


JOIN_USING_SQL = """
SELECT DISTINCT l.book_reader_id, b.title, r.reader_name
FROM book_reader l JOIN reader r ON l.reader_id = r.reader_id JOIN book b ON l.book_id = b.book_id
"""


def join_bridge(book_author: DataFrame, author: DataFrame, book: DataFrame) -> DataFrame:
    """Author and edition pairs through the link table; a pair linked twice gives two rows."""
    return (book_author.join(author.select("author_id", "author_name"), "author_id")
            .join(book.select("book_id", "title"), "book_id")
            .select("book_author_id", "author_name", "title"))


JOIN_BRIDGE_SQL = """
SELECT ba.book_author_id, a.author_name, b.title
FROM book_author ba JOIN author a ON ba.author_id = a.author_id JOIN book b ON ba.book_id = b.book_id
"""


def join_composite(book: DataFrame, new_book: DataFrame) -> DataFrame:
    """Pairs of an edition and a delivery line equal on title and year.

    The delivery side is broadcast behind a row check, so the catalogue is not shuffled.
    """
    lines = bounded_broadcast(new_book, changes.DELIVERY_BROADCAST_ROWS)
    return book.select("book_id", "title", "year_publication") \
        .join(lines, ["title", "year_publication"]).select("book_id", "publisher_name", "amount")


JOIN_COMPOSITE_SQL = """
SELECT b.book_id, n.publisher_name, n.amount
FROM book b JOIN new_book n ON b.title = n.title AND b.year_publication = n.year_publication
"""


def join_natural(book: DataFrame, genre: DataFrame, publisher: DataFrame) -> DataFrame:
    """Editions joined to genre and publisher on the column names they share."""
    joined = natural_join(natural_join(book, bounded_broadcast(genre)), bounded_broadcast(publisher))
    return joined.select("genre_id", "publisher_id", "book_id", "title", "year_publication",
                         "available_numbers", "genre_name", "publisher_name")


JOIN_NATURAL_SQL = """
SELECT genre_id, publisher_id, book_id, title, year_publication, available_numbers, genre_name, publisher_name
FROM book NATURAL JOIN genre NATURAL JOIN publisher
"""


def join_left_unmatched(new_book: DataFrame, book: DataFrame) -> DataFrame:
    """Delivery lines (repeats kept) matching no edition on title and year."""
    return changes.unmatched_lines(new_book, book)


JOIN_LEFT_UNMATCHED_SQL = """
SELECT n.title, n.publisher_name, n.year_publication, n.amount FROM new_book n
LEFT JOIN (SELECT DISTINCT title, year_publication FROM book) b
  ON b.title = n.title AND b.year_publication = n.year_publication
WHERE b.title IS NULL
"""


def anti_not_in(book: DataFrame, book_author: DataFrame) -> DataFrame:
    """Books whose id is NOT IN the link table's book ids (one NULL id empties the result)."""
    return not_in(book.select("book_id", "title"), "book_id", book_author, "book_id")


ANTI_NOT_IN_SQL = "SELECT book_id, title FROM book WHERE book_id NOT IN (SELECT book_id FROM book_author)"


def semi_in(new_book: DataFrame, book: DataFrame) -> DataFrame:
    """Delivery lines whose title is some edition's title; each line appears once.

    The catalogue is first reduced to the delivered titles it holds.
    """
    return new_book.join(changes.present_keys(book, new_book, ["title"]), "title", "left_semi")


SEMI_IN_SQL = "SELECT * FROM new_book WHERE title IN (SELECT title FROM book)"


def join_aggregate(book: DataFrame, book_reader: DataFrame) -> DataFrame:
    """Editions with their loan counts (only books with loans)."""
    return loan_counts(book_reader).join(book.select("book_id", "title"), "book_id").select("book_id", "title", "loans")


JOIN_AGGREGATE_SQL = """
SELECT b.book_id, b.title, c.loans FROM book b JOIN (
  SELECT book_id, count(DISTINCT book_reader_id) AS loans FROM book_reader GROUP BY book_id) c
ON b.book_id = c.book_id
"""


def lookup_key(new_book: DataFrame, publisher: DataFrame) -> DataFrame:
    """Each delivery line with the lowest publisher id registered under its name."""
    return changes.resolve_publisher(new_book, publisher)


LOOKUP_KEY_SQL = """
SELECT n.*, p.publisher_id FROM new_book n LEFT JOIN (
  SELECT publisher_name, min(publisher_id) AS publisher_id FROM publisher GROUP BY publisher_name) p
ON n.publisher_name = p.publisher_name
"""


# ----------------------------------------------------------- set operations

def union_distinct(author: DataFrame, reader: DataFrame, publisher: DataFrame) -> DataFrame:
    """Every distinct person or firm name from authors, readers and publishers."""
    return (author.select(F.col("author_name").alias("name"))
            .union(reader.select("reader_name"))
            .union(publisher.select("publisher_name"))
            .distinct())


UNION_DISTINCT_SQL = """
SELECT author_name AS name FROM author UNION SELECT reader_name FROM reader UNION SELECT publisher_name FROM publisher
"""


def union_mixed_types(book: DataFrame, genre: DataFrame) -> DataFrame:
    """Per genre name, out-of-stock editions as text or the "none" marker."""
    per_genre = (book.join(bounded_broadcast(genre.select("genre_id", "genre_name")), "genre_id")
                 .groupBy("genre_name")
                 .agg(F.count_if(F.col("available_numbers") == 0).alias("z"),
                      F.count_if(F.col("available_numbers") > 0).alias("p")))
    label = F.when(F.col("z") > 0, F.col("z").cast("string")).otherwise(F.lit(NONE_MARKER))
    return per_genre.where((F.col("z") > 0) | (F.col("p") > 0)).select("genre_name", label.alias("stockouts"))


UNION_MIXED_TYPES_SQL = """
WITH j AS (SELECT g.genre_name, b.available_numbers FROM book b JOIN genre g ON b.genre_id = g.genre_id)
SELECT genre_name, CAST(count(*) AS VARCHAR) AS stockouts FROM j WHERE available_numbers = 0 GROUP BY genre_name
UNION
SELECT genre_name, 'нет' FROM j GROUP BY genre_name
HAVING count(*) FILTER (WHERE available_numbers = 0) = 0 AND count(*) FILTER (WHERE available_numbers > 0) > 0
"""


def except_distinct(new_book: DataFrame, book: DataFrame, publisher: DataFrame) -> DataFrame:
    """Distinct delivered editions that are not catalogued (NULLs equal)."""
    return new_book.select(*changes.EDITION).subtract(changes.catalogue_editions(book, publisher))


EXCEPT_DISTINCT_SQL = """
SELECT title, publisher_name, year_publication FROM new_book
EXCEPT
SELECT b.title, p.publisher_name, b.year_publication FROM book b JOIN publisher p ON b.publisher_id = p.publisher_id
"""


def except_nested(new_book: DataFrame, book: DataFrame) -> DataFrame:
    """Distinct delivery lines whose title is not new to the catalogue (NULL titles stay)."""
    new_titles = new_book.select("title").subtract(book.select("title")).where(F.col("title").isNotNull())
    return new_book.distinct().join(new_titles, "title", "left_anti").select(*new_book.columns)


EXCEPT_NESTED_SQL = """
SELECT * FROM new_book
EXCEPT
SELECT * FROM new_book WHERE title IN (SELECT title FROM new_book EXCEPT SELECT title FROM book)
"""


# --------------------------------------------------------- scalar functions

def date_span_days(book_reader: DataFrame) -> DataFrame:
    """Length of each loan with two valid dates, counting both end days."""
    return _loan_days(book_reader).where(F.col("days").isNotNull()) \
        .dropDuplicates(["book_reader_id"]).select("book_reader_id", "days")


DATE_SPAN_DAYS_SQL = f"""
WITH {LOANS_CTE}
SELECT book_reader_id, CAST(date_diff('day', borrow_date, return_date) + 1 AS INTEGER) AS days
FROM loans WHERE borrow_date IS NOT NULL AND return_date IS NOT NULL
"""


def round_half_away_by_title(book: DataFrame) -> DataFrame:
    """Mean stock per title rounded to a whole number, halves away from zero."""
    mean = exact_mean(F.sum("available_numbers"), F.count("available_numbers"))
    return book.groupBy("title").agg(round_half_away(mean).cast("double").alias("rounded_avg"))


ROUND_HALF_AWAY_SQL = """
SELECT title, CAST(CASE WHEN n = 0 THEN NULL WHEN s >= 0 THEN (2 * s + n) // (2 * n)
                        ELSE -((2 * (-s) + n) // (2 * n)) END AS DOUBLE) AS rounded_avg
FROM (SELECT title, sum(available_numbers)::HUGEINT AS s, count(available_numbers)::HUGEINT AS n
      FROM book GROUP BY title) t
"""


def abs_value(book: DataFrame) -> DataFrame:
    """Each book's absolute gap between its stock and the rounded catalogue mean."""
    gap = F.abs(F.col("available_numbers").cast("long") - _rounded_mean(book)).cast("double")
    return book.select("book_id", gap.alias("gap"))


ABS_VALUE_SQL = f"""
WITH {ROUNDED_MEAN_CTE}
SELECT book_id, CAST(abs(available_numbers - m) AS DOUBLE) AS gap FROM book, mean
"""


def add_subtract(book: DataFrame, new_book: DataFrame) -> DataFrame:
    """Stock plus one matching line's amount, per (edition, line) pair."""
    lines = bounded_broadcast(new_book.select("title", "year_publication", "amount"), changes.DELIVERY_BROADCAST_ROWS)
    pairs = book.select("book_id", "title", "year_publication", "available_numbers") \
        .join(lines, ["title", "year_publication"])
    return pairs.select("book_id", "available_numbers", "amount",
                        (F.col("available_numbers") + F.col("amount")).alias("new_stock"))


ADD_SUBTRACT_SQL = """
SELECT b.book_id, b.available_numbers, n.amount, CAST(b.available_numbers + n.amount AS INTEGER) AS new_stock
FROM book b JOIN new_book n ON b.title = n.title AND b.year_publication = n.year_publication
"""


def concat_number(book: DataFrame) -> DataFrame:
    """A label joining a fixed phrase to each book's stock; NULL stock gives NULL."""
    return book.select("book_id", signed_label(ABOVE, F.col("available_numbers")).alias("label"))


CONCAT_NUMBER_SQL = "SELECT book_id, 'больше на ' || CAST(available_numbers AS VARCHAR) || '.0' AS label FROM book"


# ---------------------------------------------------------- batch changes

def insert_select(book: DataFrame, new_book: DataFrame, publisher: DataFrame) -> DataFrame:
    """The book table plus the unmatched delivery lines whose publisher is known."""
    return changes.insert_unmatched(book, new_book, publisher)[0]


def _appended_sql(source: str) -> str:
    return f"""SELECT (SELECT coalesce(max(book_id), 0) FROM book)
         + row_number() OVER (ORDER BY {NULLS_FIRST_DELIVERY}) AS book_id,
       title, NULL::BIGINT AS genre_id, publisher_id, year_publication, amount AS available_numbers
FROM (SELECT s.*, p.publisher_id FROM {source} s JOIN pubs p ON s.publisher_name = p.publisher_name) k"""


PUBS_CTE = """pubs AS (
  SELECT publisher_name, min(publisher_id) AS publisher_id FROM publisher
  WHERE publisher_name IS NOT NULL GROUP BY publisher_name
)"""

UNMATCHED_CTE = """unmatched AS (
  SELECT n.* FROM new_book n WHERE NOT EXISTS (
    SELECT 1 FROM book b WHERE b.title = n.title AND b.year_publication = n.year_publication)
)"""

INSERT_SELECT_SQL = f"""
WITH {PUBS_CTE}, {UNMATCHED_CTE}
SELECT * FROM book
UNION ALL
{_appended_sql('unmatched')}
"""


def update_from(book: DataFrame, new_book: DataFrame) -> DataFrame:
    """Each edition's stock raised by the amounts of the lines matching its title and year."""
    return changes.add_to_matches(book, new_book)


DELTA_CTE = """delta AS (
  SELECT title, year_publication, sum(amount) AS s FROM new_book
  WHERE title IS NOT NULL AND year_publication IS NOT NULL GROUP BY title, year_publication
)"""

UPDATED_SELECT = """SELECT b.book_id, b.title, b.genre_id, b.publisher_id, b.year_publication,
  CASE WHEN d.title IS NOT NULL THEN CAST(b.available_numbers + d.s AS INTEGER) ELSE b.available_numbers END
    AS available_numbers
FROM book b LEFT JOIN delta d ON b.title = d.title AND b.year_publication = d.year_publication"""

UPDATE_FROM_SQL = f"WITH {DELTA_CTE}\n{UPDATED_SELECT}"


def update_by_key(book: DataFrame, new_book: DataFrame) -> DataFrame:
    """Every edition of a delivered title takes that title's winning amount."""
    return changes.overwrite_by_title(book, new_book)


WINNERS_SQL = """SELECT title, amount FROM (
    SELECT title, amount, row_number() OVER (PARTITION BY title ORDER BY
      publisher_name DESC NULLS LAST, year_publication DESC NULLS LAST, amount DESC NULLS LAST) AS rn
    FROM {source} WHERE title IS NOT NULL) w WHERE rn = 1"""

UPDATE_BY_KEY_SQL = f"""
WITH winners AS ({WINNERS_SQL.format(source='new_book')})
SELECT b.book_id, b.title, b.genre_id, b.publisher_id, b.year_publication,
  CASE WHEN w.title IS NOT NULL THEN w.amount ELSE b.available_numbers END AS available_numbers
FROM book b LEFT JOIN winners w ON b.title = w.title
"""


def append_with_ids(book: DataFrame, new_book: DataFrame) -> DataFrame:
    """Every delivery line numbered above the catalogue's highest book id."""
    return number_above(book, new_book, "book_id", DELIVERY_ORDER) \
        .select("book_id", *DELIVERY_ORDER)


APPEND_WITH_IDS_SQL = f"""
SELECT (SELECT coalesce(max(book_id), 0) FROM book) + row_number() OVER (ORDER BY {NULLS_FIRST_DELIVERY}) AS book_id,
       title, publisher_name, year_publication, amount
FROM new_book
"""


def check_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated primary keys and orphan foreign keys of the library tables."""
    return key_problems(tables)


def _check_keys_sql() -> str:
    from shelfmark.schema import FOREIGN_KEYS, PRIMARY_KEYS
    parts = [f"SELECT '{t}' AS table_name, '{k}' AS column_name, CAST({k} AS BIGINT) AS key_value, "
             f"'duplicate' AS problem, count(*) AS rows FROM {t} GROUP BY {k} HAVING count(*) > 1"
             for t, k in PRIMARY_KEYS.items()]
    parts += [f"SELECT '{c}', '{col}', CAST({col} AS BIGINT), 'orphan', count(*) FROM {c} "
              f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {PRIMARY_KEYS[p]} FROM {p} "
              f"WHERE {PRIMARY_KEYS[p]} IS NOT NULL) GROUP BY {col}"
              for c, col, p in FOREIGN_KEYS]
    return "\nUNION ALL\n".join(parts)


CHECK_KEYS_SQL = _check_keys_sql()


def batch_existing(new_book: DataFrame, book: DataFrame, publisher: DataFrame) -> DataFrame:
    """Distinct delivery lines whose title has no uncatalogued edition in the delivery."""
    return changes.split_delivery(new_book, book, publisher).existing


NEW_TITLES_CTE = """new_titles AS (
  SELECT title FROM (
    SELECT title, publisher_name, year_publication FROM new_book
    EXCEPT
    SELECT b.title, p.publisher_name, b.year_publication FROM book b JOIN publisher p ON b.publisher_id = p.publisher_id
  ) k WHERE title IS NOT NULL
)"""

BATCH_EXISTING_SQL = f"""
WITH {NEW_TITLES_CTE}
SELECT * FROM new_book EXCEPT SELECT * FROM new_book WHERE title IN (SELECT title FROM new_titles)
"""


def batch_new(new_book: DataFrame, book: DataFrame, publisher: DataFrame) -> DataFrame:
    """Every delivery line (repeats kept) whose title has an uncatalogued edition."""
    return changes.split_delivery(new_book, book, publisher).new


BATCH_NEW_SQL = f"""
WITH {NEW_TITLES_CTE}
SELECT * FROM new_book WHERE title IN (SELECT title FROM new_titles)
"""


def delivery_classification(new_book: DataFrame, book: DataFrame, publisher: DataFrame) -> DataFrame:
    """Distinct delivery lines with copies, class (existing/new/rejected) and publisher id."""
    return changes.classify_delivery(new_book, book, publisher)


DELIVERY_CLASSIFICATION_SQL = f"""
WITH {NEW_TITLES_CTE}, {PUBS_CTE}, lines AS (
  SELECT title, publisher_name, year_publication, amount, count(*) AS copies FROM new_book
  GROUP BY ALL
)
SELECT l.title, l.publisher_name, l.year_publication, l.amount, l.copies,
  CASE WHEN l.title IS NULL OR l.title NOT IN (SELECT title FROM new_titles) THEN 'existing'
       WHEN p.publisher_id IS NOT NULL THEN 'new' ELSE 'rejected' END AS class,
  p.publisher_id
FROM lines l LEFT JOIN pubs p ON l.publisher_name = p.publisher_name
"""


def before_after(book: DataFrame, new_book: DataFrame, publisher: DataFrame,
                 keys: Sequence[str] = changes.TITLE_YEAR) -> DataFrame:
    """Editions added or changed by the additive restock, with stock before and after."""
    after = changes.restock_merge(book, new_book, publisher, keys).book
    return changes.before_after(book, after)
