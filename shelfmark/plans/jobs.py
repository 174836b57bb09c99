"""Jobs that write: restocking, loading, deleting, validating and report batches.

Every job writes whole tables (``overwrite``) into folders it is given, so a
rerun replaces its earlier output instead of appending to it. Changes to the
catalogue go through :class:`~shelfmark.sources.snapshots.SnapshotStore`, which
makes them restartable without applying a delivery twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmark.functions.dates import strict_date
from shelfmark.operators import changes
from shelfmark.operators.keys import cascade_delete as remove_publishers
from shelfmark.operators.keys import check_keys
from shelfmark.operators.loans import typed_loans
from shelfmark.plans import reports
from shelfmark.plans.operations import (
    NEW_TITLES_CTE,
    PUBS_CTE,
    DELTA_CTE,
    UNMATCHED_CTE,
    UPDATED_SELECT,
    WINNERS_SQL,
    _appended_sql,
)
from shelfmark.schema import LIBRARY_TABLES, LOADED_SCHEMAS
from shelfmark.sources.snapshots import SnapshotStore, replace_table
from shelfmark.sources.tables import Library, read_text_table

def run_concurrently(work: Callable[[str], tuple], names: Sequence[str], threads: int = 4) -> list[tuple]:
    """Run independent Spark jobs, one per name, from a few threads at once.

    Spark schedules jobs from several threads side by side, so small tables do
    not leave the cluster idle while they run one after another. Results keep
    the order of ``names``; the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=min(threads, len(names))) as pool:
        return list(pool.map(work, names))


# ------------------------------------------------------------------ restock

RESTOCKS: dict[str, Callable[..., changes.Restock]] = {
    "merge": changes.restock_merge,
    "merge_by_edition": partial(changes.restock_merge, keys=changes.EDITION),
    "overwrite": changes.restock_overwrite,
    "overwrite_by_edition": changes.restock_overwrite_by_edition,
}


@dataclass
class RestockRun:
    """A delivery's outputs, read back from the snapshot store.

    ``book`` is the latest catalogue. ``rejects`` and ``changes`` belong to ``version``,
    which holds this delivery; ``applied`` is false if an earlier call had applied it.
    ``staged`` holds the lines of the delivery that was applied last.
    """

    version: int
    applied: bool
    book: DataFrame
    rejects: DataFrame
    changes: DataFrame
    staged: DataFrame


def _typed_lines(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.col("title").cast("string"), F.col("publisher_name").cast("string"),
        F.col("year_publication").cast("int"), F.col("amount").cast("int"))


def stage_values(lines: DataFrame, path: str) -> DataFrame:
    """Write delivery lines as the typed staging table at ``path``, replacing the previous one."""
    return replace_table(_typed_lines(lines), path)


def apply_delivery(
    spark: SparkSession,
    store_root: str,
    book: DataFrame,
    publisher: DataFrame,
    delivery: DataFrame,
    delivery_id: str,
    mode: str = "merge",
) -> RestockRun:
    """Stage a delivery and apply it to the catalogue as the next snapshot.

    Writes below ``store_root``: ``staging`` (the staged lines), ``classified`` (the lines
    compared with the catalogue, once for all outputs), and in the snapshot store ``book/table`` (next book table), ``book/rejects`` (lines
    that could not be applied) and ``book/changes`` (books before and after).
    ``book`` is the starting catalogue when the store holds no snapshot yet.
    ``delivery_id`` names the delivery, for example by its number or file name. Each id
    is applied once, whatever its lines: a repeat order needs an id of its own, and a
    delivery sent again under its old id changes nothing, the staging table included.
    """
    restock = RESTOCKS[mode]
    store = SnapshotStore(spark, f"{store_root}/book", base=book)
    if store.committed_version(delivery_id) is None:
        staged = stage_values(delivery, f"{store_root}/staging")
    else:
        staged = spark.read.parquet(f"{store_root}/staging")

    def change(prior: DataFrame) -> dict:
        result = restock(prior, staged, publisher, store=lambda lines: replace_table(lines, f"{store_root}/classified"))
        return {
            "table": result.book,
            "rejects": result.rejects,
            "changes": lambda before, after: changes.before_after(before, after),
        }

    version, applied = store.apply(delivery_id, change)
    return RestockRun(version, applied, store.read(), store.read(version, "rejects"),
                      store.read(version, "changes"), staged)


RESTOCK_MERGE_SQL = f"""
WITH {PUBS_CTE}, {UNMATCHED_CTE}, {DELTA_CTE}
{UPDATED_SELECT}
UNION ALL
{_appended_sql('unmatched')}
"""

_BOOK_WITH_NAME = """bp AS (
  SELECT b.*, p.publisher_name FROM book b LEFT JOIN publisher p ON b.publisher_id = p.publisher_id
)"""

RESTOCK_MERGE_BY_EDITION_SQL = f"""
WITH {PUBS_CTE}, {_BOOK_WITH_NAME}, delta AS (
  SELECT title, publisher_name, year_publication, sum(amount) AS s FROM new_book
  WHERE title IS NOT NULL AND publisher_name IS NOT NULL AND year_publication IS NOT NULL
  GROUP BY title, publisher_name, year_publication
), unmatched AS (
  SELECT n.* FROM new_book n WHERE NOT EXISTS (
    SELECT 1 FROM bp WHERE bp.title = n.title AND bp.year_publication = n.year_publication
                       AND bp.publisher_name = n.publisher_name)
)
SELECT bp.book_id, bp.title, bp.genre_id, bp.publisher_id, bp.year_publication,
  CASE WHEN d.title IS NOT NULL THEN CAST(bp.available_numbers + d.s AS INTEGER) ELSE bp.available_numbers END
    AS available_numbers
FROM bp LEFT JOIN delta d
  ON bp.title = d.title AND bp.publisher_name = d.publisher_name AND bp.year_publication = d.year_publication
UNION ALL
{_appended_sql('unmatched')}
"""

RESTOCK_OVERWRITE_SQL = f"""
WITH {NEW_TITLES_CTE}, {PUBS_CTE}, existing AS (
  SELECT * FROM new_book EXCEPT SELECT * FROM new_book WHERE title IN (SELECT title FROM new_titles)
), fresh AS (
  SELECT * FROM new_book WHERE title IN (SELECT title FROM new_titles)
), winners AS ({WINNERS_SQL.format(source='existing')})
SELECT b.book_id, b.title, b.genre_id, b.publisher_id, b.year_publication,
  CASE WHEN w.title IS NOT NULL THEN w.amount ELSE b.available_numbers END AS available_numbers
FROM book b LEFT JOIN winners w ON b.title = w.title
UNION ALL
{_appended_sql('fresh')}
"""

RESTOCK_OVERWRITE_BY_EDITION_SQL = f"""
WITH {PUBS_CTE}, {_BOOK_WITH_NAME}, catalogued AS (
  SELECT n.* FROM new_book n WHERE EXISTS (
    SELECT 1 FROM bp WHERE bp.title = n.title AND bp.year_publication = n.year_publication
                       AND bp.publisher_name = n.publisher_name)
), fresh AS (
  SELECT n.* FROM new_book n WHERE NOT EXISTS (
    SELECT 1 FROM bp WHERE bp.title = n.title AND bp.year_publication = n.year_publication
                       AND bp.publisher_name = n.publisher_name)
), winners AS ({WINNERS_SQL.format(source='catalogued')})
SELECT b.book_id, b.title, b.genre_id, b.publisher_id, b.year_publication,
  CASE WHEN w.title IS NOT NULL THEN w.amount ELSE b.available_numbers END AS available_numbers
FROM book b LEFT JOIN winners w ON b.title = w.title
UNION ALL
{_appended_sql('fresh')}
"""

BEFORE_AFTER_SQL = f"""
WITH after AS ({RESTOCK_MERGE_SQL})
SELECT coalesce(b.book_id, a.book_id) AS book_id,
  CASE WHEN b.book_id IS NULL THEN 'added' WHEN a.book_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
  b.available_numbers AS before_available, a.available_numbers AS after_available
FROM book b FULL OUTER JOIN after a ON b.book_id = a.book_id
WHERE b.book_id IS NULL OR a.book_id IS NULL
   OR b.title IS DISTINCT FROM a.title OR b.genre_id IS DISTINCT FROM a.genre_id
   OR b.publisher_id IS DISTINCT FROM a.publisher_id OR b.year_publication IS DISTINCT FROM a.year_publication
   OR b.available_numbers IS DISTINCT FROM a.available_numbers
"""

# ---------------------------------------------------------------- loading

LOAD_REPORT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_written", T.LongType()),
])


@dataclass
class LoadResult:
    """``malformed`` counts, per table read from text, the records that did not fit the schema."""

    report: DataFrame
    tables: Library
    key_problems: DataFrame
    malformed: dict[str, int]


def _count_records(table: DataFrame) -> tuple[int, int]:
    """Records of a text table, and how many of them are malformed."""
    # Every column is counted, since only the columns in use are parsed and checked.
    counts = table.agg(F.count(F.lit(1)).alias("_records"), *[F.count(c).alias(c) for c in table.columns]).first()
    return counts["_records"], counts["_malformed"]


def load_library(spark: SparkSession, raw_root: str, out_root: str, fmt: str = "parquet", multi_line: bool = True) -> LoadResult:
    """Load the eight raw tables with declared types and write typed tables.

    ``fmt`` is ``parquet`` (``<raw_root>/<table>.parquet``) or ``csv`` (UTF-8
    text with a header line, optionally with a byte-order mark:
    ``<raw_root>/<table>.csv``). Text files must name the table's columns in order. Their
    quoted text may hold line breaks; where it never does, ``multi_line=False`` lets tasks
    share large files. Loan dates become DATE (invalid text NULL) and
    copies of a loan are written once; every other row is written as read. Repeated
    and orphan keys of the raw tables are written to ``<out_root>/_key_problems``. Each table replaces its
    earlier version.
    """
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unsupported format {fmt!r}")
    library = Library(spark, raw_root)
    raw = {n: library.table(n) if fmt == "parquet" else read_text_table(spark, f"{raw_root}/{n}.csv", n, multi_line=multi_line)
           for n in LIBRARY_TABLES}

    def load(name: str) -> tuple[str, int, int]:
        if fmt == "parquet":
            records = raw[name].count()
        else:
            records, malformed[name] = _count_records(read_text_table(spark, f"{raw_root}/{name}.csv", name, malformed_col="_malformed", multi_line=multi_line))
        frame = typed_loans(raw[name], records) if name == "book_reader" else raw[name]
        frame.write.mode("overwrite").parquet(f"{out_root}/{name}.parquet")
        return name, records, spark.read.parquet(f"{out_root}/{name}.parquet").count()

    malformed: dict[str, int] = {}
    counts = run_concurrently(load, LIBRARY_TABLES)
    loaded = Library(spark, out_root, LOADED_SCHEMAS)
    problems = replace_table(check_keys(raw, rows={name: records for name, records, _ in counts}), f"{out_root}/_key_problems")
    return LoadResult(spark.createDataFrame(counts, LOAD_REPORT), loaded, problems, malformed)


LIBRARY_LOAD_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM {t}"
     for t in LIBRARY_TABLES if t != "book_reader"]
    + ["SELECT 'book_reader', count(*), count(DISTINCT book_reader_id) FROM book_reader"])


@dataclass
class EntryResult:
    load: LoadResult
    searches: DataFrame


def library_entry(spark: SparkSession, raw_root: str, out_root: str,
                  search: tuple[str, int] = (reports.DEFAULT_GENRE, reports.DEFAULT_YEAR),
                  labelled_search: tuple[str, int] = (reports.LABELLED_GENRE, reports.DEFAULT_YEAR)) -> EntryResult:
    """Load the library, scan authors and readers, then run both catalogue searches.

    The searches read the freshly written typed tables. Their rows are returned
    together with a ``search`` column naming the search.
    """
    load = load_library(spark, raw_root, out_root)
    lib = load.tables
    for people in (lib.author, lib.reader):
        # A count would read no column; the no-op sink reads every value on the executors.
        people.write.format("noop").mode("overwrite").save()
    plain = reports.catalog_search(lib.book, lib.genre, lib.publisher, *search)
    labelled = reports.catalog_search_labeled(lib.book, lib.genre, lib.publisher, *labelled_search)
    names = ["title", "publisher_name", "year_publication"]
    searches = (
        plain.select(F.lit("catalog_search").alias("search"), *names)
        .unionByName(labelled.toDF(*names).select(F.lit("catalog_search_labeled").alias("search"), *names))
    )
    return EntryResult(load, searches)


LIBRARY_ENTRY_SQL = (
    "SELECT 'catalog_search' AS search, * FROM (" + reports.CATALOG_SEARCH_SQL + ") s\nUNION ALL\n"
    "SELECT 'catalog_search_labeled', * FROM (" + reports.CATALOG_SEARCH_LABELED_SQL + ") l"
)

# ----------------------------------------------------------- report batch

VARIANT_REPORTS = ("long_loans", "author_stockouts", "most_borrowed", "stock_vs_average")


def variant_reports(spark: SparkSession, lib: Library, out_root: str) -> DataFrame:
    """Run the four loan and stock reports on one snapshot and write each to its folder.

    All four read the same ``Library`` frames, whose file listings are fixed
    when first read. Rows written are counted by an observation on each write.
    """
    plans = {
        "long_loans": reports.long_loans(lib.book_reader, lib.book, lib.reader),
        "author_stockouts": reports.author_stockouts(lib.author, lib.book_author, lib.book),
        "most_borrowed": reports.most_borrowed(lib.book_reader, lib.book, lib.publisher),
        "stock_vs_average": reports.stock_vs_average(lib.book, lib.genre, lib.publisher),
    }

    def write(name: str) -> tuple[str, int]:
        seen = Observation(f"rows_{name}")
        plans[name].observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{out_root}/{name}")
        return name, int(seen.get["rows"])

    return spark.createDataFrame(run_concurrently(write, list(plans)), "report string, rows bigint")


VARIANT_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, count(*) AS rows FROM ({getattr(reports, name.upper() + '_SQL')}) t"
    for name in VARIANT_REPORTS)

# --------------------------------------------------------- cascade delete

DELETED_TABLES = ("publisher", "book", "book_author", "book_reader")


def cascade_delete(spark: SparkSession, lib: Library, publisher_ids: Sequence[int], out_root: str) -> DataFrame:
    """Delete publishers with their editions, links and loans; write the four tables.

    Returns the removed rows (``table_name, row_id``) as written to
    ``<out_root>/_removed``.
    """
    kept, removed = remove_publishers(lib.publisher, lib.book, lib.book_author, lib.book_reader, publisher_ids)
    for name in DELETED_TABLES:
        kept[name].write.mode("overwrite").parquet(f"{out_root}/{name}.parquet")
    return replace_table(removed, f"{out_root}/_removed")


CASCADE_DELETE_SQL = """
WITH rb AS (SELECT book_id FROM book WHERE publisher_id IN (2))
SELECT 'publisher' AS table_name, publisher_id AS row_id FROM publisher WHERE publisher_id IN (2)
UNION ALL SELECT 'book', book_id FROM rb
UNION ALL SELECT 'book_author', book_author_id FROM book_author WHERE book_id IN (SELECT book_id FROM rb)
UNION ALL SELECT DISTINCT 'book_reader', book_reader_id FROM book_reader WHERE book_id IN (SELECT book_id FROM rb)
"""

# ------------------------------------------------------ loan validation

def loan_problems(book_reader: DataFrame) -> DataFrame:
    """One row per loan and problem with its raw date texts.

    Problems: ``bad_borrow_date`` (NULL or invalid), ``bad_return_date`` (text
    that is not a valid date), ``return_before_borrow``. Only rows with a
    problem are de-duplicated, so the shuffle carries the few bad loans only.
    """
    borrow = strict_date("borrow_date")
    ret = strict_date("return_date")
    found = F.array_compact(F.array(
        F.when(borrow.isNull(), F.lit("bad_borrow_date")),
        F.when(F.col("return_date").isNotNull() & ret.isNull(), F.lit("bad_return_date")),
        F.when(borrow.isNotNull() & ret.isNotNull() & (ret < borrow), F.lit("return_before_borrow")),
    ))
    flagged = (
        book_reader.select("book_reader_id", "borrow_date", "return_date", found.alias("_problems"))
        .where(F.size("_problems") > 0)
        .dropDuplicates(["book_reader_id"])
    )
    return flagged.select("book_reader_id", F.explode("_problems").alias("problem"), "borrow_date", "return_date")


def quarantine_loans(book_reader: DataFrame, path: str) -> DataFrame:
    """Write the problem loans as the quarantine table at ``path`` and read it back."""
    return replace_table(loan_problems(book_reader), path)


LOAN_DATE_CHECK_SQL = """
WITH l AS (SELECT DISTINCT book_reader_id, borrow_date, return_date FROM book_reader),
p AS (
  SELECT *,
    CASE WHEN regexp_full_match(borrow_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(borrow_date, '%Y-%m-%d')::DATE END AS bd,
    CASE WHEN regexp_full_match(return_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(return_date, '%Y-%m-%d')::DATE END AS rd
  FROM l
)
SELECT book_reader_id, 'bad_borrow_date' AS problem, borrow_date, return_date FROM p WHERE bd IS NULL
UNION ALL
SELECT book_reader_id, 'bad_return_date', borrow_date, return_date FROM p WHERE return_date IS NOT NULL AND rd IS NULL
UNION ALL
SELECT book_reader_id, 'return_before_borrow', borrow_date, return_date FROM p
WHERE bd IS NOT NULL AND rd IS NOT NULL AND rd < bd
"""

REPLACE_TABLE_SQL = "SELECT * FROM book"
STAGE_VALUES_SQL = "SELECT * FROM new_book"

__all__ = [
    "apply_delivery",
    "cascade_delete",
    "library_entry",
    "load_library",
    "loan_problems",
    "quarantine_loans",
    "stage_values",
    "variant_reports",
]
