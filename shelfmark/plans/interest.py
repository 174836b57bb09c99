"""Who reads what: recommendations, and numbers of different readers from stored sketches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.functions.dates import strict_date
from shelfmark.operators.joins import bounded_broadcast
from shelfmark.operators.keys import spread_by_key
from shelfmark.operators.ordering import dense_positions
from shelfmark.session import run_dir
from shelfmark.sources.snapshots import SnapshotStore, replace_table

GENRE_WEIGHT = 1.0
FEW_BOOKS = 100
SKETCH_BITS = 14  # a standard error of about 0.8%, in at most 16 KB a sketch
SKETCHES_SCHEMA = "title string, month date, readers binary"
_ALL = -1


def reader_recommendations(book_reader: DataFrame, book: DataFrame, reader: DataFrame, day: dt.date = dt.date(2026, 1, 1), top: int = 10) -> DataFrame:
    """The ``top`` books for each reader that they had not borrowed before ``day``.

    Interest in a book is the number of its loans before ``day``, raised by up to ``GENRE_WEIGHT``
    times with the share of the reader's own books that have its genre.

    No reader meets all books. A reader's best new book of a genre is among the genre's first
    ``top`` + n most borrowed ones, where n counts the reader's books of that genre. So only those
    places of the genre's list, and as many of the list of all books, are looked up. Readers of at
    most ``FEW_BOOKS`` books need only the heads of the lists, which are sent to them.
    """
    loans = (spread_by_key(book_reader.where(strict_date("borrow_date") < F.lit(day)).select("book_reader_id", "book_id", "reader_id"), "book_reader_id")
             .dropDuplicates(["book_reader_id"]).join(reader.select("reader_id"), "reader_id", "left_semi"))
    pairs = loans.groupBy("reader_id", "book_id").agg(F.count("*").alias("loans"))
    borrowed = replace_table(pairs.join(book.select("book_id", "genre_id"), "book_id"), run_dir(book_reader.sparkSession, "borrowed"))

    popular = book.select("book_id", "genre_id").join(borrowed.groupBy("book_id").agg(F.sum("loans").alias("loans")), "book_id", "left").fillna(0, ["loans"])
    lists = popular.select("book_id", "genre_id", "loans", F.explode(F.array(F.lit(_ALL).cast("long"), "genre_id")).alias("list")).where("list IS NOT NULL")
    owned = spread_by_key(borrowed.select("reader_id", "book_id", "genre_id"), "reader_id").withColumn("books", F.count("*").over(Window.partitionBy("reader_id")))
    few, many = owned.where(F.col("books") <= FEW_BOOKS), owned.where(F.col("books") > FEW_BOOKS)
    return _best(_new_from_heads(few, lists, top), top).unionByName(_best(_new_from_places(many, lists, top), top))


def _best(scored: DataFrame, top: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("reader_id").orderBy(F.desc("score"), "book_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= top).select("reader_id", "rank", "book_id", "score")


def _new_from_heads(owned: DataFrame, lists: DataFrame, top: int) -> DataFrame:
    """``reader_id, book_id, score`` of each list's first new books, for readers of at most ``FEW_BOOKS`` books."""
    place = F.row_number().over(Window.partitionBy("list").orderBy(F.desc("loans"), "book_id"))
    heads = lists.withColumn("place", place).where(F.col("place") <= FEW_BOOKS + top).groupBy("list").agg(
        F.array_sort(F.collect_list(F.struct("place", "book_id", "genre_id", "loans"))).alias("head"))
    readers = owned.groupBy("reader_id").agg(F.collect_list("book_id").alias("mine"), F.collect_list("genre_id").alias("genres"))

    def wanted(genre: Column) -> Column:
        own = F.size(F.filter("genres", lambda other: other == genre))
        return F.struct(genre.cast("long").alias("list"), own.alias("own"), (1 + GENRE_WEIGHT * own / F.size("mine")).alias("weight"))

    everything = F.struct(F.lit(_ALL).cast("long").alias("list"), F.size("mine").alias("own"), F.lit(1.0).alias("weight"))
    asked = readers.select("*", F.explode(F.concat(F.array(everything), F.transform(F.array_distinct("genres"), wanted))).alias("asked")).select("reader_id", "mine", "genres", "asked.*")
    new = F.slice(F.filter(F.slice("head", 1, F.col("own") + top), lambda other: ~F.array_contains("mine", other.book_id)), 1, top)
    # The list of all books leaves out the reader's genres: their own lists give those books a higher weight.
    found = asked.join(bounded_broadcast(heads), "list").select("reader_id", "list", "genres", "weight", F.explode(new).alias("new"))
    return found.where((F.col("list") != _ALL) | F.col("new.genre_id").isNull() | ~F.array_contains("genres", F.col("new.genre_id"))).select(
        "reader_id", "new.book_id", (F.col("weight") * F.col("new.loans")).alias("score"))


def _new_from_places(owned: DataFrame, lists: DataFrame, top: int) -> DataFrame:
    """``reader_id, book_id, score`` of each list's first new books, looked up place by place."""
    placed = dense_positions(lists.drop("genre_id"), [F.col("list"), F.desc("loans"), F.col("book_id")])
    first = placed.groupBy("list").agg(F.min("position").alias("first"))
    placed = placed.join(first, "list").select("list", (F.col("position") - F.col("first")).alias("place"), "book_id", "loans")

    asked = owned.groupBy("reader_id", "books", F.col("genre_id").cast("long").alias("list")).agg(F.count("*").alias("own")).where("list IS NOT NULL")
    everything = owned.groupBy("reader_id", "books").agg(F.lit(_ALL).cast("long").alias("list"), F.count("*").alias("own"))
    weight = F.when(F.col("list") == _ALL, 1.0).otherwise(1 + GENRE_WEIGHT * F.col("own") / F.col("books"))
    places = everything.unionByName(asked).select("reader_id", "list", weight.alias("weight"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("own") + top - 1)).alias("place"))
    # A book found in both lists has its genre's higher weight.
    return (places.join(placed, ["list", "place"]).groupBy("reader_id", "book_id").agg(F.max(F.col("weight") * F.col("loans")).alias("score"))
            .join(owned.select("reader_id", "book_id"), ["reader_id", "book_id"], "left_anti"))


def reader_sketches(book_reader: DataFrame, book: DataFrame) -> DataFrame:
    """``title, month, readers``: a sketch of the different readers who borrowed the title in the month."""
    loans = book_reader.select("book_id", "reader_id", F.trunc(strict_date("borrow_date"), "month").alias("month")).where(
        "book_id IS NOT NULL AND reader_id IS NOT NULL AND month IS NOT NULL")
    by_book = loans.groupBy("book_id", "month").agg(F.hll_sketch_agg("reader_id", SKETCH_BITS).alias("readers"))
    return by_book.join(book.select("book_id", "title").where("title IS NOT NULL"), "book_id").groupBy("title", "month").agg(
        F.hll_union_agg("readers").alias("readers"))


def add_reader_sketches(spark: SparkSession, store_root: str, load_id: str, book_reader: DataFrame, book: DataFrame) -> DataFrame:
    """Add one load of loans to the stored sketches and return them all.

    Earlier loans are not read again. A load is added once under its id, and loans that come
    again under another id change nothing, because a sketch counts a reader once.
    """
    store = SnapshotStore(spark, store_root, base=spark.createDataFrame([], SKETCHES_SCHEMA))

    def add(stored: DataFrame) -> dict[str, DataFrame]:
        both = stored.unionByName(reader_sketches(book_reader, book))
        return {"table": both.groupBy("title", "month").agg(F.hll_union_agg("readers").alias("readers"))}

    store.apply(load_id, add)
    return store.read()


def monthly_title_readers(sketches: DataFrame) -> DataFrame:
    """Approximate numbers of different readers per title: in each month, and in the twelve months up to it."""
    number = F.year("month") * 12 + F.month("month")
    year = Window.partitionBy("title").orderBy(number).rangeBetween(-11, 0)
    return sketches.select("title", "month", F.hll_sketch_estimate("readers").alias("readers"),
                           F.hll_sketch_estimate(F.hll_union_agg("readers").over(year)).alias("readers_12_months"))
