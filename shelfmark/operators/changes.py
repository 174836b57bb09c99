"""Batch changes to the catalogue: additive and overwriting upserts, inserts.

Each function is a pure transform from the current tables to the next book
table (plus side outputs); writing it is left to the caller. Delivery lines are
aggregated per match key before they meet the catalogue, so the join sees at
most one delivery row per key however many lines repeat it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.joins import bounded_broadcast, lowest_id_by_name
from shelfmark.operators.keys import append_with_ids
from shelfmark.schema import BOOK, DELIVERY_ORDER

BOOK_COLUMNS = tuple(f.name for f in BOOK.fields)
Store = Callable[[DataFrame], DataFrame]

# Delivery-derived sides (summed keys, winning lines, delivered keys) are broadcast up
# to this many rows, so the catalogue streams through map-side instead of being
# shuffled; larger deliveries fall back to shuffled joins.
DELIVERY_BROADCAST_ROWS = 200_000
LINE_COLUMNS = DELIVERY_ORDER
TITLE_YEAR = ("title", "year_publication")
EDITION = ("title", "publisher_name", "year_publication")


def with_publisher_name(book: DataFrame, publisher: DataFrame) -> DataFrame:
    """``book`` plus the ``publisher_name`` of its publisher row (NULL if none)."""
    names = bounded_broadcast(publisher.select("publisher_id", "publisher_name"))
    return book.join(names, "publisher_id", "left")


def _non_null(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def delivered_per_key(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per match key: ``_delta`` (sum of non-NULL amounts) and ``_lines`` (matching lines)."""
    return _non_null(lines, keys).groupBy(*keys).agg(
        F.sum("amount").cast("int").alias("_delta"), F.count(F.lit(1)).alias("_lines"))


def add_to_matches(
    book: DataFrame,
    lines: DataFrame,
    keys: Sequence[str] = TITLE_YEAR,
    publisher: DataFrame | None = None,
) -> DataFrame:
    """Raise each matching book's stock by the summed amounts of its lines.

    A line matches a book when every key is equal (NULL never matches). The new
    stock is NULL when the stock or every matching amount is NULL. No row is
    added or removed. Keys may include ``publisher_name``, which is then taken
    from the book's publisher row.
    """
    target = book
    if "publisher_name" in keys:
        target = with_publisher_name(book, publisher)
    delta = bounded_broadcast(delivered_per_key(lines, keys), DELIVERY_BROADCAST_ROWS)
    joined = target.join(delta, list(keys), "left")
    stock = F.when(F.col("_lines").isNotNull(), F.col("available_numbers") + F.col("_delta")) \
        .otherwise(F.col("available_numbers"))
    return joined.withColumn("available_numbers", stock.cast("int")).select(*BOOK_COLUMNS)


def overwrite_by_title(book: DataFrame, lines: DataFrame) -> DataFrame:
    """Set the stock of every book whose title was delivered to that title's winning amount.

    The winner is the line last in ascending (publisher_name, year_publication,
    amount) order with NULLs first; its amount may be NULL.
    """
    winners = (
        lines.where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.max(F.struct("publisher_name", "year_publication", "amount")).alias("_win"))
        .select("title", F.col("_win.amount").alias("_amount"), F.lit(True).alias("_won"))
    )
    joined = book.join(bounded_broadcast(winners, DELIVERY_BROADCAST_ROWS), "title", "left")
    stock = F.when(F.col("_won"), F.col("_amount")).otherwise(F.col("available_numbers"))
    return joined.withColumn("available_numbers", stock).select(*BOOK_COLUMNS)


def present_keys(target: DataFrame, lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct non-NULL ``keys`` of ``target`` that some line also carries.

    The delivered keys are broadcast behind a row check, so the catalogue is
    filtered map-side and only its few matching keys are de-duplicated and
    shuffled, instead of every catalogue key.
    """
    delivered = bounded_broadcast(_non_null(lines.select(*keys), keys).distinct(), DELIVERY_BROADCAST_ROWS)
    return target.select(*keys).join(delivered, list(keys), "left_semi").distinct()


def unmatched_lines(lines: DataFrame, target: DataFrame, keys: Sequence[str] = TITLE_YEAR) -> DataFrame:
    """Lines (repeats kept) for which no target row is equal on every key; NULL never matches."""
    return lines.join(present_keys(target, lines, keys), list(keys), "left_anti").select(*lines.columns)


def resolve_publisher(lines: DataFrame, publisher: DataFrame) -> DataFrame:
    """Lines plus ``publisher_id``: the lowest id registered under the line's name."""
    names = bounded_broadcast(lowest_id_by_name(publisher, "publisher_name", "publisher_id"))
    return lines.join(names, "publisher_name", "left").select(*lines.columns, "publisher_id")


def new_editions(book: DataFrame, lines: DataFrame, publisher: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Turn lines into new book rows, or reject them when the publisher is unknown.

    Returns ``(appended, rejects)``. Appended rows have genre_id NULL, the lowest
    publisher id of the line's publisher name and stock = amount; their book ids
    run without gaps above the catalogue's highest, in ascending (title,
    publisher_name, year_publication, amount) order with NULLs first.
    """
    resolved = resolve_publisher(lines, publisher)
    rejects = resolved.where(F.col("publisher_id").isNull()).select(*LINE_COLUMNS)
    known = resolved.where(F.col("publisher_id").isNotNull())
    numbered = append_with_ids(book, known, "book_id", DELIVERY_ORDER)
    appended = numbered.select(
        "book_id", "title", F.lit(None).cast("long").alias("genre_id"), "publisher_id",
        "year_publication", F.col("amount").alias("available_numbers"))
    return appended, rejects


def insert_unmatched(book: DataFrame, lines: DataFrame, publisher: DataFrame,
                     keys: Sequence[str] = TITLE_YEAR) -> tuple[DataFrame, DataFrame]:
    """Append unmatched lines with a known publisher to ``book``; returns (next book, rejects)."""
    target = with_publisher_name(book, publisher) if "publisher_name" in keys else book
    appended, rejects = new_editions(book, unmatched_lines(lines, target, keys), publisher)
    return book.select(*BOOK_COLUMNS).unionByName(appended), rejects


@dataclass
class Restock:
    """The result of applying one delivery: the next book table and the rejected lines."""

    book: DataFrame
    rejects: DataFrame
    appended: DataFrame


def as_planned(classified: DataFrame) -> DataFrame:
    """Leave classified lines unstored; every output that uses them classifies again."""
    return classified


def restock_merge(book: DataFrame, lines: DataFrame, publisher: DataFrame,
                  keys: Sequence[str] = TITLE_YEAR, store: Store = as_planned) -> Restock:
    """Additive upsert: matched books gain the delivered copies, the rest become new editions.

    ``keys`` is (title, year_publication) by default; pass the full edition key
    (title, publisher_name, year_publication) to match on the publisher as well.
    Matching and appending both read the prior table, so they see one snapshot.
    ``store`` may write the unmatched lines and read them back, so that numbering,
    appending and rejecting them does not search the catalogue again.
    """
    updated = add_to_matches(book, lines, keys, publisher)
    target = with_publisher_name(book, publisher) if "publisher_name" in keys else book
    appended, rejects = new_editions(book, store(unmatched_lines(lines, target, keys)), publisher)
    return Restock(updated.unionByName(appended), rejects, appended)


@dataclass
class DeliverySplit:
    """Delivery lines split into catalogued titles and titles with a new edition."""

    existing: DataFrame
    new: DataFrame
    new_titles: DataFrame


def catalogue_editions(book: DataFrame, publisher: DataFrame) -> DataFrame:
    """(title, publisher_name, year_publication) of every book that has a publisher row."""
    names = bounded_broadcast(publisher.select("publisher_id", "publisher_name"))
    return book.join(names, "publisher_id").select(*EDITION)


def split_delivery(lines: DataFrame, book: DataFrame, publisher: DataFrame) -> DeliverySplit:
    """Classify lines by title: one uncatalogued edition makes every line of its title new.

    K is the distinct delivered editions minus the catalogue's (NULLs equal, as in
    SQL EXCEPT); T is the non-NULL titles of K. ``new`` holds every line whose
    title is in T, repeats kept; ``existing`` the distinct other lines, including
    lines with a NULL title.
    """
    # Only catalogue editions whose title was delivered can cancel a delivered edition.
    delivered_titles = bounded_broadcast(
        lines.where(F.col("title").isNotNull()).select("title").distinct(), DELIVERY_BROADCAST_ROWS)
    candidates = catalogue_editions(book.join(delivered_titles, "title", "left_semi"), publisher)
    uncatalogued = lines.select(*EDITION).subtract(candidates)
    titles = uncatalogued.where(F.col("title").isNotNull()).select("title").distinct()
    new = lines.join(titles, "title", "left_semi").select(*lines.columns)
    existing = lines.distinct().join(titles, "title", "left_anti").select(*lines.columns)
    return DeliverySplit(existing, new, titles)


def classify_delivery(lines: DataFrame, book: DataFrame, publisher: DataFrame) -> DataFrame:
    """One row per distinct line with ``copies``, ``class`` and resolved ``publisher_id``.

    ``class`` is ``existing``, ``new`` (new title, known publisher) or ``rejected``
    (new title, publisher unknown or NULL).
    """
    split = split_delivery(lines, book, publisher)
    counted = lines.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    flagged = counted.join(split.new_titles.withColumn("_new", F.lit(True)), "title", "left")
    names = bounded_broadcast(lowest_id_by_name(publisher, "publisher_name", "publisher_id"))
    resolved = flagged.join(names, "publisher_name", "left")
    cls = (F.when(F.col("_new").isNull(), F.lit("existing"))
           .when(F.col("publisher_id").isNotNull(), F.lit("new"))
           .otherwise(F.lit("rejected")))
    return resolved.select(*LINE_COLUMNS, "copies", cls.alias("class"), "publisher_id")


def _overwrite(book: DataFrame, publisher: DataFrame, classified: DataFrame) -> Restock:
    """Overwrite from the lines not flagged ``is_new`` and append the flagged ones."""
    updated = overwrite_by_title(book, classified.where("NOT is_new").select(*LINE_COLUMNS))
    appended, rejects = new_editions(book, classified.where("is_new").select(*LINE_COLUMNS), publisher)
    return Restock(updated.unionByName(appended), rejects, appended)


def restock_overwrite(book: DataFrame, lines: DataFrame, publisher: DataFrame, store: Store = as_planned) -> Restock:
    """Overwriting upsert, classifying every line before any change.

    Titles of existing lines take their winning line's amount on every edition;
    new lines with a known publisher are appended, the others rejected. ``store`` may
    write the classified lines and read them back, so that each output does not
    classify them again.
    """
    titles = split_delivery(lines, book, publisher).new_titles.withColumn("_new", F.lit(True))
    classified = lines.join(titles, "title", "left").select(*LINE_COLUMNS, F.col("_new").isNotNull().alias("is_new"))
    return _overwrite(book, publisher, store(classified))


def restock_overwrite_by_edition(book: DataFrame, lines: DataFrame, publisher: DataFrame, store: Store = as_planned) -> Restock:
    """Overwriting upsert in which a catalogued edition is never appended again.

    A line is catalogued when some book has its title and year and a publisher row
    named like the line's publisher; NULLs never match. ``store`` is as for
    :func:`restock_overwrite`.
    """
    present = present_keys(catalogue_editions(book, publisher), lines, EDITION).withColumn("_known", F.lit(True))
    classified = lines.join(present, list(EDITION), "left").select(*LINE_COLUMNS, F.col("_known").isNull().alias("is_new"))
    return _overwrite(book, publisher, store(classified))


def row_fingerprint(columns: Sequence[str]):
    """Two independent hashes of a row's values and NULL flags (96 bits together).

    Spark's hash functions skip NULL inputs, so each column's NULL flag is hashed
    too; otherwise (NULL, 5) and (5, NULL) would hash alike.
    """
    parts = [p for c in columns for p in (F.col(c).isNull(), F.col(c))]
    return F.xxhash64(*parts), F.hash(*parts)


def before_after(before: DataFrame, after: DataFrame, key: str = "book_id",
                 measure: str = "available_numbers", label: str = "available") -> DataFrame:
    """One row per key whose row differs between two snapshots (NULL equal to NULL).

    ``change`` is ``added``, ``removed`` or ``changed``; ``before_<label>`` and
    ``after_<label>`` hold ``measure`` from each side, NULL where a side lacks the row.
    Only the key, a 96-bit row fingerprint and the measure cross the shuffle of
    the full outer join, not whole rows with their long titles; two rows of the
    same key are treated as equal only when both hashes agree.
    """
    cols = [c for c in before.columns if c != key]

    def side(df: DataFrame, tag: str) -> DataFrame:
        h1, h2 = row_fingerprint(cols)
        return df.select(key, h1.alias(f"_{tag}1"), h2.alias(f"_{tag}2"),
                         F.col(measure).alias(f"_{tag}m"), F.lit(True).alias(f"_in_{tag}"))

    joined = side(before, "b").join(side(after, "a"), key, "full")
    differs = (F.col("_in_b").isNull() | F.col("_in_a").isNull()
               | (F.col("_b1") != F.col("_a1")) | (F.col("_b2") != F.col("_a2")))
    change = (F.when(F.col("_in_b").isNull(), F.lit("added"))
              .when(F.col("_in_a").isNull(), F.lit("removed"))
              .otherwise(F.lit("changed")))
    return joined.where(differs).select(
        key, change.alias("change"),
        F.col("_bm").alias(f"before_{label}"), F.col("_am").alias(f"after_{label}"))
