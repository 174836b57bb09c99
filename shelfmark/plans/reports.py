"""The catalogue and circulation reports.

Each report is a lazy DataFrame plan over the raw tables. Dimension tables of
fixed size (genre, publisher) are broadcast behind a row-count check; the
growing ones (book, reader, author) are left to the planner, which shuffles
them and lets AQE split partitions of hot keys. Loans are filtered before they
are de-duplicated, and link and loan rows are aggregated per key before they
meet a dimension whenever the report only needs counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.dates import inclusive_days, strict_date
from shelfmark.functions.labels import ABOVE, BELOW, EQUAL, NONE_MARKER, deviation_label
from shelfmark.functions.numbers import exact_mean, round_half_away, shortest_decimal_text
from shelfmark.operators.joins import bounded_broadcast
from shelfmark.operators.loans import loan_counts
from shelfmark.operators.ordering import top_with_ties
from shelfmark.plans.sql_common import LOANS_CTE, ROUNDED_MEAN_CTE

# Headings of the labelled catalogue search: "Title", "Publisher", "Year".
LABELLED_HEADINGS = {"title": "Название", "publisher_name": "Издательство", "year_publication": "Год"}

# Display headings of the long-loans report: "Title", "Reader", "Number of days".
LONG_LOAN_HEADINGS = {"title": "Название", "reader_name": "Читатель", "days": "Количество_дней"}

DEFAULT_GENRE = "Детектив"      # "Detective", the genre of the plain search
LABELLED_GENRE = "Роман"        # "Novel", the genre of the labelled search
DEFAULT_YEAR = 2016
LONG_LOAN_DAYS = 14


def _publishers(publisher: DataFrame) -> DataFrame:
    return bounded_broadcast(publisher.select("publisher_id", "publisher_name"))


def _genres(genre: DataFrame) -> DataFrame:
    return bounded_broadcast(genre.select("genre_id", "genre_name"))


def catalog_search(book: DataFrame, genre: DataFrame, publisher: DataFrame,
                   genre_name: str = DEFAULT_GENRE, year: int = DEFAULT_YEAR) -> DataFrame:
    """Editions of one genre published strictly after ``year``, with publisher, newest first.

    The genre name and the year are compared as values (never spliced into SQL
    text); both filters reach the Parquet scans.
    """
    wanted = bounded_broadcast(genre.where(F.col("genre_name") == F.lit(genre_name)).select("genre_id"))
    return (
        book.where(F.col("year_publication") > F.lit(year))
        .join(wanted, "genre_id")
        .join(_publishers(publisher), "publisher_id")
        .orderBy(F.col("year_publication").desc(), F.col("title").asc(), F.col("book_id").asc())
        .select("title", "publisher_name", "year_publication")
    )


def catalog_search_labeled(book: DataFrame, genre: DataFrame, publisher: DataFrame,
                           genre_name: str = LABELLED_GENRE, year: int = DEFAULT_YEAR,
                           headings: dict[str, str] = LABELLED_HEADINGS) -> DataFrame:
    """:func:`catalog_search` with display headings instead of column names."""
    return catalog_search(book, genre, publisher, genre_name, year).withColumnsRenamed(headings)


CATALOG_SEARCH_SQL = """
SELECT b.title, p.publisher_name, b.year_publication
FROM book b JOIN genre g ON b.genre_id = g.genre_id JOIN publisher p ON b.publisher_id = p.publisher_id
WHERE g.genre_name = 'Детектив' AND b.year_publication > 2016
ORDER BY b.year_publication DESC, b.title NULLS FIRST
"""

CATALOG_SEARCH_LABELED_SQL = """
SELECT b.title AS "Название", p.publisher_name AS "Издательство", b.year_publication AS "Год"
FROM book b JOIN genre g ON b.genre_id = g.genre_id JOIN publisher p ON b.publisher_id = p.publisher_id
WHERE g.genre_name = 'Роман' AND b.year_publication > 2016
ORDER BY b.year_publication DESC, b.title NULLS FIRST
"""


def long_loans(book_reader: DataFrame, book: DataFrame, reader: DataFrame,
               min_days: int = LONG_LOAN_DAYS) -> DataFrame:
    """Returned loans longer than ``min_days`` days counting both end days.

    Columns ``title, reader_name, days``; ordered by title, days descending,
    reader name, with the loan id breaking ties so that many equal rows (a hot
    edition lent to one reading-room account) can still be range-split. Copies
    of a loan are identical, so the length filter runs on the raw rows and only
    the surviving loans are de-duplicated.
    """
    days = inclusive_days(strict_date("borrow_date"), strict_date("return_date"))
    loans = (
        book_reader.select("book_reader_id", "book_id", "reader_id", days.alias("days"))
        .where(F.col("days") > min_days)
        .dropDuplicates(["book_reader_id"])
    )
    return (
        loans.join(book.select("book_id", "title"), "book_id")
        .join(reader.select("reader_id", "reader_name"), "reader_id")
        .orderBy(F.col("title").asc(), F.col("days").desc(), F.col("reader_name").asc(),
                 F.col("book_reader_id").asc())
        .select("title", "reader_name", "days")
    )


def with_headings(df: DataFrame, headings: dict[str, str]) -> DataFrame:
    """Project ``df`` with display headings; columns not in ``headings`` keep their names."""
    return df.select(*[F.col(c).alias(headings.get(c, c)) for c in df.columns])


LONG_LOANS_SQL = f"""
WITH {LOANS_CTE}
SELECT b.title, r.reader_name, CAST(date_diff('day', l.borrow_date, l.return_date) + 1 AS INTEGER) AS days
FROM loans l JOIN book b ON l.book_id = b.book_id JOIN reader r ON l.reader_id = r.reader_id
WHERE l.borrow_date IS NOT NULL AND l.return_date IS NOT NULL
  AND date_diff('day', l.borrow_date, l.return_date) + 1 > 14
ORDER BY b.title NULLS FIRST, days DESC, r.reader_name NULLS FIRST
"""


def author_stockouts(author: DataFrame, book_author: DataFrame, book: DataFrame) -> DataFrame:
    """Per author name, the number of out-of-stock edition links, or the "none" marker.

    Links are joined to stock and counted per author id first, so an author on
    a large share of the links is combined map-side; only one row per author id
    meets the author table, and namesakes are merged afterwards.
    """
    per_author = (
        book_author.select("book_id", "author_id")
        .join(book.select("book_id", "available_numbers"), "book_id")
        .groupBy("author_id")
        .agg(F.count_if(F.col("available_numbers") == 0).alias("z"),
             F.count_if(F.col("available_numbers") > 0).alias("p"))
    )
    per_name = (
        per_author.join(author.select("author_id", "author_name"), "author_id")
        .groupBy("author_name")
        .agg(F.sum("z").alias("z"), F.sum("p").alias("p"))
    )
    stockouts = F.when(F.col("z") > 0, F.col("z").cast("string")).otherwise(F.lit(NONE_MARKER))
    return (
        per_name.where((F.col("z") > 0) | (F.col("p") > 0))
        .select("author_name", stockouts.alias("stockouts"))
        .orderBy(F.col("author_name").asc_nulls_first())
    )


AUTHOR_STOCKOUTS_SQL = """
WITH joined AS (
  SELECT a.author_name, b.available_numbers
  FROM book_author ba JOIN author a ON ba.author_id = a.author_id JOIN book b ON ba.book_id = b.book_id
), zero AS (
  SELECT author_name, count(*) AS z FROM joined WHERE available_numbers = 0 GROUP BY author_name
)
SELECT author_name, CAST(z AS VARCHAR) AS stockouts FROM zero
UNION ALL
SELECT DISTINCT j.author_name, 'нет' AS stockouts FROM joined j
WHERE j.available_numbers > 0
  AND NOT EXISTS (SELECT 1 FROM zero WHERE zero.author_name IS NOT DISTINCT FROM j.author_name)
ORDER BY author_name NULLS FIRST
"""


def most_borrowed(book_reader: DataFrame, book: DataFrame, publisher: DataFrame) -> DataFrame:
    """Every edition tied for the highest number of loans, with publisher and count.

    The maximum is taken over all counted book ids, orphans included, before the
    join to the catalogue; the result is never cut to one row.
    """
    top = top_with_ties(loan_counts(book_reader), "loans")
    return (
        top.join(book.select("book_id", "title", "publisher_id", "year_publication"), "book_id")
        .join(_publishers(publisher), "publisher_id")
        .orderBy(F.col("title").asc(), F.col("publisher_name").asc(), F.col("year_publication").desc(),
                 F.col("book_id").asc())
        .select("title", "publisher_name", "year_publication", "loans")
    )


MOST_BORROWED_SQL = """
WITH counts AS (
  SELECT book_id, count(DISTINCT book_reader_id) AS loans FROM book_reader
  WHERE book_id IS NOT NULL GROUP BY book_id
)
SELECT b.title, p.publisher_name, b.year_publication, c.loans
FROM counts c JOIN book b ON c.book_id = b.book_id JOIN publisher p ON b.publisher_id = p.publisher_id
WHERE c.loans = (SELECT max(loans) FROM counts)
ORDER BY b.title NULLS FIRST, p.publisher_name NULLS FIRST, b.year_publication DESC
"""


def _rounded_mean(df: DataFrame, column: str = "available_numbers"):
    """Scalar subquery: the mean of non-NULL ``column``, rounded half away from zero."""
    return df.agg(
        round_half_away(exact_mean(F.sum(column), F.count(column))).cast("long")
    ).scalar()


def stock_vs_average(book: DataFrame, genre: DataFrame, publisher: DataFrame) -> DataFrame:
    """Each edition labelled against the rounded mean stock of the joined editions.

    The mean is one aggregate row used as a scalar subquery, never an
    unpartitioned window over the catalogue.
    """
    editions = book.join(_genres(genre), "genre_id").join(_publishers(publisher), "publisher_id")
    m = _rounded_mean(editions)
    return (
        editions.select("book_id", "title", "genre_name", "publisher_name",
                        deviation_label(F.col("available_numbers"), m).alias("deviation"))
        .orderBy("title", "deviation", "book_id")
        .select("title", "genre_name", "publisher_name", "deviation")
    )


STOCK_VS_AVERAGE_SQL = """
WITH e AS (
  SELECT b.title, g.genre_name, p.publisher_name, b.available_numbers
  FROM book b JOIN genre g ON b.genre_id = g.genre_id JOIN publisher p ON b.publisher_id = p.publisher_id
), mean AS (
  SELECT CASE WHEN n = 0 THEN NULL WHEN s >= 0 THEN (2 * s + n) // (2 * n)
              ELSE -((2 * (-s) + n) // (2 * n)) END AS m
  FROM (SELECT sum(available_numbers)::HUGEINT AS s, count(available_numbers)::HUGEINT AS n FROM e) t
)
SELECT title, genre_name, publisher_name,
  CASE WHEN available_numbers = m THEN 'равно среднему'
       WHEN available_numbers > m THEN 'больше на ' || CAST(available_numbers - m AS VARCHAR) || '.0'
       WHEN available_numbers < m THEN 'меньше на ' || CAST(m - available_numbers AS VARCHAR) || '.0'
  END AS deviation
FROM e, mean
ORDER BY title NULLS FIRST, deviation NULLS FIRST
"""


def stock_vs_average_by_title(book: DataFrame, genre: DataFrame, publisher: DataFrame) -> DataFrame:
    """Like :func:`stock_vs_average`, with each gap averaged over a title's editions on its side.

    The mean covers the whole book table. Editions are first reduced to one row
    per (title, side, genre name, publisher name) with gap sums and counts; the
    per-title mean is then a window over those few rows per (title, side), so a
    title with very many editions never sends them all to one task.
    """
    m = _rounded_mean(book)
    gap = F.col("available_numbers").cast("long") - m
    side = F.signum(gap).cast("int")
    groups = (
        book.where(F.col("available_numbers").isNotNull())
        .join(_genres(genre), "genre_id")
        .join(_publishers(publisher), "publisher_id")
        .select("title", "genre_name", "publisher_name", side.alias("side"), F.abs(gap).alias("gap"))
        .groupBy("title", "side", "genre_name", "publisher_name")
        .agg(F.sum("gap").alias("gap_sum"), F.count(F.lit(1)).alias("gap_n"))
    )
    per_title = Window.partitionBy("title", "side")
    mean_gap = exact_mean(F.sum("gap_sum").over(per_title), F.sum("gap_n").over(per_title))
    text = shortest_decimal_text(round_half_away(mean_gap, 4))
    deviation = (F.when(F.col("side") == 0, F.lit(EQUAL))
                 .when(F.col("side") > 0, F.concat(F.lit(ABOVE), text))
                 .otherwise(F.concat(F.lit(BELOW), text)))
    return groups.select("title", "genre_name", "publisher_name", deviation.alias("deviation"))


STOCK_VS_AVERAGE_BY_TITLE_SQL = f"""
WITH {ROUNDED_MEAN_CTE}, e AS (
  SELECT b.title, g.genre_name, p.publisher_name,
         sign(b.available_numbers - m) AS side, abs(b.available_numbers - m)::HUGEINT AS gap
  FROM book b JOIN genre g ON b.genre_id = g.genre_id JOIN publisher p ON b.publisher_id = p.publisher_id, mean
  WHERE b.available_numbers IS NOT NULL
), t AS (
  SELECT title, side, (20000 * sum(gap) + count(*)) // (2 * count(*)) AS v
  FROM e GROUP BY title, side
), txt AS (
  SELECT title, side,
         regexp_replace(CAST(v // 10000 AS VARCHAR) || '.' || lpad(CAST(v % 10000 AS VARCHAR), 4, '0'), '0+$', '') AS s
  FROM t
)
SELECT DISTINCT e.title, e.genre_name, e.publisher_name,
  CASE WHEN e.side = 0 THEN 'равно среднему'
       WHEN e.side > 0 THEN 'больше на ' || CASE WHEN txt.s LIKE '%.' THEN txt.s || '0' ELSE txt.s END
       ELSE 'меньше на ' || CASE WHEN txt.s LIKE '%.' THEN txt.s || '0' ELSE txt.s END END AS deviation
FROM e JOIN txt ON e.title IS NOT DISTINCT FROM txt.title AND e.side = txt.side
"""


PROJECT_ALIAS_SQL = f"""
WITH {LOANS_CTE}
SELECT b.title AS "Название", r.reader_name AS "Читатель",
       CAST(date_diff('day', l.borrow_date, l.return_date) + 1 AS INTEGER) AS "Количество_дней"
FROM loans l JOIN book b ON l.book_id = b.book_id JOIN reader r ON l.reader_id = r.reader_id
WHERE date_diff('day', l.borrow_date, l.return_date) + 1 > 14
"""


# ------------------------------------------------------- circulation desk

OVERDUE_DAYS = 14


def overdue_loans(book_reader: DataFrame, book: DataFrame, reader: DataFrame,
                  max_days: int = OVERDUE_DAYS, as_of=None) -> DataFrame:
    """Open loans out for more than ``max_days`` days (both end days counted) on ``as_of``.

    ``as_of`` defaults to the latest valid borrow date among all loans, so the
    report is reproducible on a snapshot of the tables. Columns
    ``book_reader_id, title, reader_name, borrow_date, days_out``, longest first.
    Loans with an invalid borrow date, or whose book or reader row is missing,
    are left out.
    """
    borrowed = strict_date("borrow_date")
    if as_of is None:
        as_of = book_reader.agg(F.max(borrowed)).scalar()
    else:
        as_of = F.lit(as_of).cast("date")
    open_loans = (
        book_reader.where(F.col("return_date").isNull())
        .select("book_reader_id", "book_id", "reader_id", borrowed.alias("borrow_date"))
        .withColumn("days_out", inclusive_days("borrow_date", as_of))
        .where(F.col("days_out") > max_days)
        .dropDuplicates(["book_reader_id"])
    )
    return (
        open_loans.join(book.select("book_id", "title"), "book_id")
        .join(reader.select("reader_id", "reader_name"), "reader_id")
        .orderBy(F.col("days_out").desc(), F.col("book_reader_id").asc())
        .select("book_reader_id", "title", "reader_name", "borrow_date", "days_out")
    )


OVERDUE_LOANS_SQL = """
WITH open_loans AS (
  SELECT DISTINCT book_reader_id, book_id, reader_id,
    CASE WHEN regexp_full_match(borrow_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(borrow_date, '%Y-%m-%d')::DATE END AS borrow_date
  FROM book_reader WHERE return_date IS NULL
), as_of AS (
  SELECT max(CASE WHEN regexp_full_match(borrow_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN try_strptime(borrow_date, '%Y-%m-%d')::DATE END) AS d
  FROM book_reader
)
SELECT l.book_reader_id, b.title, r.reader_name, l.borrow_date,
       CAST(date_diff('day', l.borrow_date, as_of.d) + 1 AS INTEGER) AS days_out
FROM open_loans l JOIN book b ON l.book_id = b.book_id JOIN reader r ON l.reader_id = r.reader_id, as_of
WHERE date_diff('day', l.borrow_date, as_of.d) + 1 > 14
ORDER BY days_out DESC, l.book_reader_id
"""


def reader_activity(book_reader: DataFrame, reader: DataFrame) -> DataFrame:
    """Per reader: distinct loans, open loans, and first and last valid borrow date.

    Loans are de-duplicated on their id first (a uniform shuffle), then counted
    per reader with partial aggregation, so a reading-room account holding a
    large share of the loans is combined map-side. Only loans whose reader row
    exists count; readers without loans are left out.
    """
    loans = book_reader.select(
        "book_reader_id", "reader_id", strict_date("borrow_date").alias("borrowed"),
        F.col("return_date").isNull().alias("is_open"),
    ).dropDuplicates(["book_reader_id"])
    per_reader = loans.groupBy("reader_id").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if("is_open").alias("open_loans"),
        F.min("borrowed").alias("first_borrow"),
        F.max("borrowed").alias("last_borrow"),
    )
    return per_reader.join(reader.select("reader_id", "reader_name"), "reader_id").select(
        "reader_id", "reader_name", "loans", "open_loans", "first_borrow", "last_borrow")


READER_ACTIVITY_SQL = """
WITH loans AS (
  SELECT DISTINCT book_reader_id, reader_id, return_date IS NULL AS is_open,
    CASE WHEN regexp_full_match(borrow_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(borrow_date, '%Y-%m-%d')::DATE END AS borrowed
  FROM book_reader
)
SELECT r.reader_id, r.reader_name, count(*) AS loans, count(*) FILTER (WHERE l.is_open) AS open_loans,
       min(l.borrowed) AS first_borrow, max(l.borrowed) AS last_borrow
FROM loans l JOIN reader r ON l.reader_id = r.reader_id
GROUP BY r.reader_id, r.reader_name
"""


def title_stock(book: DataFrame) -> DataFrame:
    """Per title (NULL titles form one): editions, copies in stock, editions out of or without stock."""
    return book.groupBy("title").agg(
        F.count(F.lit(1)).alias("editions"),
        F.sum("available_numbers").alias("copies"),
        F.count_if(F.col("available_numbers") == 0).alias("out_of_stock"),
        F.count_if(F.col("available_numbers").isNull()).alias("unknown_stock"),
    )


TITLE_STOCK_SQL = """
SELECT title, count(*) AS editions, sum(available_numbers)::BIGINT AS copies,
       count(*) FILTER (WHERE available_numbers = 0) AS out_of_stock,
       count(*) FILTER (WHERE available_numbers IS NULL) AS unknown_stock
FROM book GROUP BY title
"""
