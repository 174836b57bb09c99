"""Reports on how loans run over time: peaks, months, survival and the stock of the day.

Loans are first reduced to counts per book and day, month or length. Those counts meet the
book table and are summed in windows, so a window holds a row per day or month and never a
popular book's loans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.dates import inclusive_days, strict_date
from shelfmark.operators.loans import distinct_loans, valid_loans
from shelfmark.plans.sql_common import LOANS_CTE


def peak_loans(book_reader: DataFrame, book: DataFrame) -> DataFrame:
    """The most copies of each edition on loan on any one day, and the earliest such day.

    A loan takes a copy on every day from borrowing to return, both included; an open loan
    takes one without end. Each loan adds one on its first day and takes it back after its last.
    """
    loans = valid_loans(book_reader).where("book_id IS NOT NULL")
    changes = loans.select("book_id", F.explode(F.array(
        F.struct(F.col("borrow_date").alias("day"), F.lit(1).alias("copies")),
        F.struct(F.date_add("return_date", 1).alias("day"), F.lit(-1).alias("copies")))).alias("change")).where("change.day IS NOT NULL")
    daily = changes.groupBy("book_id", "change.day").agg(F.sum("change.copies").alias("copies"))
    on_loan = daily.select("book_id", "day", F.sum("copies").over(Window.partitionBy("book_id").orderBy("day")).alias("on_loan"))
    # The greatest number comes first, then the earliest day.
    peak = on_loan.groupBy("book_id").agg(F.max(F.struct("on_loan", (-F.unix_date("day")).alias("before"))).alias("peak"))
    return book.select("book_id", "title", "available_numbers").join(peak, "book_id").select(
        "book_id", "title", "available_numbers", F.col("peak.on_loan").alias("peak_loans"), F.date_from_unix_date(-F.col("peak.before")).alias("peak_date"))


PEAK_LOANS_SQL = f"""
WITH {LOANS_CTE},
sound AS (
  SELECT l.* FROM loans l JOIN (SELECT DISTINCT book_reader_id, return_date IS NULL AS open FROM book_reader) r USING (book_reader_id)
  WHERE borrow_date IS NOT NULL AND (open OR return_date >= borrow_date)
),
days AS (SELECT DISTINCT book_id, borrow_date AS day FROM sound),
taken AS (
  SELECT d.book_id, d.day, count(*) AS n FROM days d JOIN sound s
    ON s.book_id = d.book_id AND s.borrow_date <= d.day AND (s.return_date IS NULL OR s.return_date >= d.day)
  GROUP BY ALL
)
SELECT b.book_id, b.title, b.available_numbers, max(n), arg_min(day, (-n, day))
FROM taken JOIN book b USING (book_id) GROUP BY ALL
"""


def _genre_names(book: DataFrame, genre: DataFrame) -> DataFrame:
    """``book_id, genre_name``, NULL where the genre is missing or nameless."""
    return book.select("book_id", "genre_id").join(genre.select("genre_id", "genre_name"), "genre_id", "left").select("book_id", "genre_name")


def circulation_history(book_reader: DataFrame, book: DataFrame, genre: DataFrame) -> DataFrame:
    """Loans made and returned per genre and month, and those still out when the month ends.

    Loans of unknown books and of books without a named genre form the group with a NULL name.
    """
    events = valid_loans(book_reader).select("book_id", F.explode(F.array(
        F.struct(F.trunc("borrow_date", "month").alias("month"), F.lit(1).alias("borrowed"), F.lit(0).alias("returned")),
        F.struct(F.trunc("return_date", "month").alias("month"), F.lit(0).alias("borrowed"), F.lit(1).alias("returned")))).alias("e")).where("e.month IS NOT NULL")
    by_book = events.groupBy("book_id", "e.month").agg(F.sum("e.borrowed").alias("borrowed"), F.sum("e.returned").alias("returned"))
    monthly = by_book.join(_genre_names(book, genre), "book_id", "left").groupBy("month", "genre_name").agg(
        F.sum("borrowed").alias("borrowed"), F.sum("returned").alias("returned"))
    so_far = Window.partitionBy("genre_name").orderBy("month")
    return monthly.select("month", "genre_name", "borrowed", "returned", F.sum(F.col("borrowed") - F.col("returned")).over(so_far).alias("on_loan"))


_SOUND_WITH_GENRE = f"""{LOANS_CTE},
sound AS (
  SELECT l.*, g.genre_name FROM loans l
  JOIN (SELECT DISTINCT book_reader_id, return_date IS NULL AS open FROM book_reader) r USING (book_reader_id)
  LEFT JOIN book b ON b.book_id = l.book_id LEFT JOIN genre g ON g.genre_id = b.genre_id
  WHERE borrow_date IS NOT NULL AND (open OR return_date >= borrow_date)
)"""

CIRCULATION_HISTORY_SQL = f"""
WITH {_SOUND_WITH_GENRE},
months AS (
  SELECT genre_name, date_trunc('month', borrow_date)::DATE AS month FROM sound
  UNION SELECT genre_name, date_trunc('month', return_date)::DATE FROM sound WHERE return_date IS NOT NULL
)
SELECT month, m.genre_name,
  count(*) FILTER (date_trunc('month', borrow_date) = month), count(*) FILTER (date_trunc('month', return_date) = month),
  count(*) FILTER (borrow_date < month + INTERVAL 1 MONTH AND (return_date IS NULL OR return_date >= month + INTERVAL 1 MONTH))
FROM months m JOIN sound s ON s.genre_name IS NOT DISTINCT FROM m.genre_name GROUP BY ALL
"""


def loan_survival(book_reader: DataFrame, book: DataFrame, genre: DataFrame) -> DataFrame:
    """The share of each genre's loans still out after any number of days (Kaplan-Meier estimate).

    Open loans count as at risk for as long as they were observed, which is up to the latest
    date of all loans. A row stands for a length at which loans were returned.
    """
    loans = valid_loans(book_reader)
    last = loans.agg(F.max(F.greatest("borrow_date", "return_date"))).scalar()
    lengths = loans.groupBy("book_id", inclusive_days(F.col("borrow_date"), F.coalesce("return_date", last)).alias("days")).agg(
        F.count("return_date").alias("returned"), F.count("*").alias("ended"))
    by_genre = lengths.join(_genre_names(book, genre), "book_id", "left").groupBy("genre_name", "days").agg(
        F.sum("returned").alias("returned"), F.sum("ended").alias("ended"))
    # From the longest length down, the loans that lasted at least as long.
    at_risk = by_genre.withColumn("at_risk", F.sum("ended").over(Window.partitionBy("genre_name").orderBy(F.desc("days")))).where("returned > 0")
    still_out = F.product(1 - F.col("returned") / F.col("at_risk")).over(
        Window.partitionBy("genre_name").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return at_risk.select("genre_name", "days", "at_risk", "returned", still_out.alias("still_out"))


LOAN_SURVIVAL_SQL = f"""
WITH {_SOUND_WITH_GENRE},
timed AS (
  SELECT genre_name, return_date IS NOT NULL AS back,
    coalesce(return_date, (SELECT max(greatest(borrow_date, coalesce(return_date, borrow_date))) FROM sound)) - borrow_date + 1 AS days
  FROM sound
),
steps AS (
  SELECT r.genre_name, r.days, count(*) AS at_risk, r.returned
  FROM (SELECT genre_name, days, count(*) AS returned FROM timed WHERE back GROUP BY ALL) r
  JOIN timed t ON t.genre_name IS NOT DISTINCT FROM r.genre_name AND t.days >= r.days GROUP BY ALL
)
SELECT genre_name, days::INT, at_risk, returned,
  product(1 - returned / at_risk) OVER (PARTITION BY genre_name ORDER BY days) FROM steps
"""


def stock_at_loan(book_reader: DataFrame, versions: DataFrame) -> DataFrame:
    """Each loan with the stock of its edition on the day of borrowing.

    ``versions`` has ``book_id, valid_from, stock``: a version holds from its first day until the
    book's next one. Each book's versions travel as one short list, so a loan meets one row and
    is never multiplied, and a popular book's loans can be split between tasks. Loans before the
    first version, without a real borrow date or of unknown books have NULLs.
    """
    loans = distinct_loans(book_reader, "book_id", "borrow_date").withColumn("borrow_date", strict_date("borrow_date"))
    by_book = versions.where("book_id IS NOT NULL").groupBy("book_id").agg(F.collect_list(F.struct("valid_from", "stock")).alias("versions"))
    in_force = F.array_max(F.filter("versions", lambda v: v["valid_from"] <= F.col("borrow_date")))
    found = loans.join(by_book, "book_id", "left").withColumn("version", in_force)
    return found.select("book_reader_id", "book_id", "borrow_date", "version.valid_from", "version.stock")
