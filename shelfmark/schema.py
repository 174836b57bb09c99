"""Declared types of the library tables and their key metadata."""

from __future__ import annotations

from pyspark.sql import types as T

GENRE = T.StructType([
    T.StructField("genre_id", T.LongType()),
    T.StructField("genre_name", T.StringType()),
])

PUBLISHER = T.StructType([
    T.StructField("publisher_id", T.LongType()),
    T.StructField("publisher_name", T.StringType()),
])

AUTHOR = T.StructType([
    T.StructField("author_id", T.LongType()),
    T.StructField("author_name", T.StringType()),
])

READER = T.StructType([
    T.StructField("reader_id", T.LongType()),
    T.StructField("reader_name", T.StringType()),
])

BOOK = T.StructType([
    T.StructField("book_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genre_id", T.LongType()),
    T.StructField("publisher_id", T.LongType()),
    T.StructField("year_publication", T.IntegerType()),
    T.StructField("available_numbers", T.IntegerType()),
])

BOOK_AUTHOR = T.StructType([
    T.StructField("book_author_id", T.LongType()),
    T.StructField("book_id", T.LongType()),
    T.StructField("author_id", T.LongType()),
])

# Loans as exported: the two dates arrive as text and are parsed by the reader.
BOOK_READER_RAW = T.StructType([
    T.StructField("book_reader_id", T.LongType()),
    T.StructField("book_id", T.LongType()),
    T.StructField("reader_id", T.LongType()),
    T.StructField("borrow_date", T.StringType()),
    T.StructField("return_date", T.StringType()),
])

# Loans once loaded: dates are DATE, invalid text is NULL, one row per loan.
BOOK_READER = T.StructType([
    T.StructField("book_reader_id", T.LongType()),
    T.StructField("book_id", T.LongType()),
    T.StructField("reader_id", T.LongType()),
    T.StructField("borrow_date", T.DateType()),
    T.StructField("return_date", T.DateType()),
])

# Incoming delivery lines; they have no key.
NEW_BOOK = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("publisher_name", T.StringType()),
    T.StructField("year_publication", T.IntegerType()),
    T.StructField("amount", T.IntegerType()),
])

RAW_SCHEMAS: dict[str, T.StructType] = {
    "genre": GENRE,
    "publisher": PUBLISHER,
    "author": AUTHOR,
    "reader": READER,
    "book": BOOK,
    "book_author": BOOK_AUTHOR,
    "book_reader": BOOK_READER_RAW,
    "new_book": NEW_BOOK,
}

# Schemas of the tables as written by the library load: loans carry DATE columns.
LOADED_SCHEMAS: dict[str, T.StructType] = {**RAW_SCHEMAS, "book_reader": BOOK_READER}

LIBRARY_TABLES = tuple(RAW_SCHEMAS)

PRIMARY_KEYS: dict[str, str] = {
    "genre": "genre_id",
    "publisher": "publisher_id",
    "author": "author_id",
    "reader": "reader_id",
    "book": "book_id",
    "book_author": "book_author_id",
    "book_reader": "book_reader_id",
}

# (child table, child column, parent table); the parent column is the parent's key.
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("book", "genre_id", "genre"),
    ("book", "publisher_id", "publisher"),
    ("book_author", "book_id", "book"),
    ("book_author", "author_id", "author"),
    ("book_reader", "book_id", "book"),
    ("book_reader", "reader_id", "reader"),
)

# Delivery line ordering used whenever new rows receive generated keys.
DELIVERY_ORDER = ("title", "publisher_name", "year_publication", "amount")
