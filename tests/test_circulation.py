"""Circulation reports, catalogue upkeep, recommendations and alerts, with results worked out by hand."""

import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfmark.plans import circulation, editions, interest
from shelfmark.schema import RAW_SCHEMAS
from shelfmark.streaming import alerts
from tests.fixture import d, library
from tests.test_plans import plan_text


def test_peak_counts_a_copy_returned_and_lent_again_on_one_day_twice(spark):
    lib = library(spark, book_reader=[
        (1, 1, 1, "2024-01-01", "2024-01-05"), (2, 1, 2, "2024-01-05", "2024-01-09"), (2, 1, 2, "2024-01-05", "2024-01-09"),
        (3, 1, 3, "2024-01-20", None), (4, 1, 3, "2024-01-21", "2024-01-21"),
        (5, 2, 1, "2024-02-30", "2024-03-01"), (6, 2, 1, "2024-02-02", "soon"), (7, 2, 1, "2024-02-02", "2024-02-01"),
        (8, 99, 1, "2024-01-01", None), (9, None, 1, "2024-01-01", None)])
    assert [tuple(r) for r in circulation.peak_loans(lib.book_reader, lib.book).collect()] == [(1, "Atlas", 0, 2, d("2024-01-05"))]


def test_survival_with_ties_and_open_loans(spark):
    # Lengths 3, 3 and 5 days returned; open loans seen for 3 and 10 days, up to the latest date.
    lib = library(spark, book_reader=[
        (1, 1, 1, "2024-01-01", "2024-01-03"), (2, 1, 1, "2024-01-02", "2024-01-04"), (3, 2, 1, "2024-01-01", "2024-01-05"),
        (4, 1, 1, "2024-01-08", None), (5, 2, 1, "2024-01-01", None), (6, 3, 1, "2024-01-10", None)])
    rows = {r.days: r for r in circulation.loan_survival(lib.book_reader, lib.book, lib.genre).collect()}
    assert {k: (r.genre_name, r.at_risk, r.returned) for k, r in rows.items()} == {3: ("Crime", 5, 2), 5: ("Crime", 2, 1)}
    assert rows[3].still_out == pytest.approx(3 / 5) and rows[5].still_out == pytest.approx(3 / 10)


def test_monthly_balance(spark):
    lib = library(spark, book_reader=[(1, 1, 1, "2024-01-30", "2024-02-02"), (2, 2, 1, "2024-01-01", None), (3, 1, 1, "2024-04-01", "2024-04-30"),
                                      (4, 7, 1, "2024-01-01", "2024-01-01"), (5, 99, 1, "2024-01-09", None)])
    rows = {(r.month, r.genre_name): (r.borrowed, r.returned, r.on_loan) for r in circulation.circulation_history(lib.book_reader, lib.book, lib.genre).collect()}
    assert rows == {(d("2024-01-01"), "Crime"): (2, 0, 2), (d("2024-02-01"), "Crime"): (0, 1, 1), (d("2024-04-01"), "Crime"): (1, 1, 1),
                    (d("2024-01-01"), None): (2, 1, 1)}


def test_stock_of_the_version_in_force(spark):
    versions = spark.createDataFrame([(1, d("2024-01-01"), 5), (1, d("2024-02-01"), None), (1, d("2024-03-01"), 7), (None, d("2020-01-01"), 9)],
                                     "book_id long, valid_from date, stock long")
    days = ["2023-12-31", "2024-01-01", "2024-02-15", "2024-03-01", "2024-13-01", None]
    lib = library(spark, book_reader=[*[(i, 1, 1, day, None) for i, day in enumerate(days)], (6, None, 1, "2024-01-01", None), (7, 2, 1, "2024-01-01", None), (7, 2, 1, "2024-01-01", None)])
    rows = {r.book_reader_id: (r.valid_from, r.stock) for r in circulation.stock_at_loan(lib.book_reader, versions).collect()}
    assert rows == {0: (None, None), 1: (d("2024-01-01"), 5), 2: (d("2024-02-01"), None), 3: (d("2024-03-01"), 7),
                    4: (None, None), 5: (None, None), 6: (None, None), 7: (None, None)}


def test_merging_editions_twice_changes_nothing(spark, tmp_path):
    lib = library(
        spark, publisher=[(1, "North"), (2, "North"), (3, None)],
        book=[(4, "Odes", None, 2, 2020, 6), (3, "Odes", 2, 1, 2020, None), (9, "Odes", 1, 1, 2020, 2), (5, "Odes", 2, 1, 2021, 1), (6, "Odes", 2, 3, 2020, 1), (7, "Odes", 2, 3, 2020, 1)],
        book_author=[(1, 4, 1), (2, 3, 1), (3, 9, None), (4, 4, None), (5, 5, 1)],
        book_reader=[(1, 4, 1, "2024-01-01", None), (1, 4, 1, "2024-01-01", None), (2, 9, 1, "x", None), (3, 5, 1, "x", None), (4, 77, 1, "x", None), (5, None, 1, "x", None)])
    first = editions.merge_duplicate_editions(lib, str(tmp_path / "one"))
    assert sorted(map(tuple, first.report.collect())) == [
        (3, "Odes", 2, 1, 2020, 8, 3, 2, 2), (5, "Odes", 2, 1, 2021, 1, 1, 1, 1), (6, "Odes", 2, 3, 2020, 1, 1, 0, 0), (7, "Odes", 2, 3, 2020, 1, 1, 0, 0)]
    assert sorted(r.book_author_id for r in first.book_author.collect()) == [1, 3, 5]
    assert first.book_reader.count() == 6
    written = {name: lib.table(name) for name in RAW_SCHEMAS} | {"book": first.book, "book_author": first.book_author, "book_reader": first.book_reader}
    again = editions.merge_duplicate_editions(type(lib).from_frames(spark, written), str(tmp_path / "two"))
    for table in ("book", "book_author", "book_reader"):
        assert Counter(map(tuple, getattr(again, table).collect())) == Counter(map(tuple, getattr(first, table).collect()))


def test_titles_alike_but_for_case_space_and_unicode_form(spark):
    composed, decomposed = "Café  Straße", unicodedata.normalize("NFD", "café strasse")
    titles = [(composed, 1), (composed, 2), (decomposed, 3), ("Cafe strasse", 4), (None, 5), ("same", 6), (" Same ", 7)]
    lib = library(spark, book=[(i, title, 1, 1, 2020, 1) for i, title in enumerate([decomposed.upper(), decomposed.upper(), "same", "SAME", None])],
                  new_book=[(title, "North", 2020, n) for title, n in titles])
    rows = Counter(map(tuple, editions.delivery_title_review(lib.new_book, lib.book).collect()))
    assert rows == Counter([(composed, decomposed.upper(), 2, 2), (decomposed, decomposed.upper(), 1, 2), (" Same ", "same", 1, 1), (" Same ", "SAME", 1, 1)])


def test_recommendations_are_new_and_complete(spark):
    # Reader 1 has borrowed all but one book, reader 2 only book 1, reader 3 nothing before the day.
    loans = [(i, i, 1, "2025-01-01", None) for i in range(1, 8)] + [(20, 1, 2, "2025-01-01", None), (21, 5, 3, "2026-01-01", None), (22, 8, 2, "2026-02-01", None)]
    lib = library(spark, book_reader=loans)
    rows = interest.reader_recommendations(lib.book_reader, lib.book, lib.reader, top=3).collect()
    by_reader = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.rank):
        by_reader[r.reader_id].append((r.rank, r.book_id, r.score))
    assert by_reader == {1: [(1, 8, 0.0)], 2: [(1, 2, 2.0), (2, 5, 2.0), (3, 6, 2.0)]}


@pytest.mark.parametrize("few", [0, 4, 100])
def test_recommendations_equal_a_search_of_all_books(spark, monkeypatch, few):
    """Whether a reader's lists are sent as heads or looked up place by place."""
    monkeypatch.setattr(interest, "FEW_BOOKS", few)
    genres = {b: b % 3 or None for b in range(1, 31)}
    loans = [(i, 1 + i * i % 29, 1 + i % 3 * (i % 2), "2025-01-01", None) for i in range(60)]
    lib = library(spark, book=[(b, "Odes", genre, 1, 2020, 1) for b, genre in genres.items()], book_reader=loans)
    counts, expected = Counter(b for _, b, *_ in loans), []
    for reader in {r for _, _, r, *_ in loans}:
        own = {b for _, b, r, *_ in loans if r == reader}
        share = {g: sum(genres[b] == g for b in own) / len(own) for g in (1, 2)}
        scores = sorted((-counts[b] * (1 + share.get(genres[b], 0)), b) for b in genres if b not in own)
        expected += [(reader, rank, b, pytest.approx(-score)) for rank, (score, b) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, interest.reader_recommendations(lib.book_reader, lib.book, lib.reader, top=5).collect())) == expected


def test_readers_of_few_books_are_not_shuffled_place_by_place(spark):
    lib = library(spark)
    lists = lib.book.selectExpr("book_id", "genre_id", "1L AS loans", "genre_id AS list")
    owned = lib.book.selectExpr("1L AS reader_id", "book_id", "genre_id").repartition(2, "reader_id")
    assert "BroadcastHashJoin" in plan_text(interest._new_from_heads(owned, lists, 10))


def test_reader_numbers_do_not_depend_on_the_order_of_loads(spark, tmp_path):
    rows = [(i, 1 + i % 3, i % 700, f"2024-{1 + i % 12:02d}-05", None) for i in range(6000)] + [(9001, 1, None, "2024-01-05", None), (9002, 99, 1, "2024-01-05", None)]
    lib = library(spark, book_reader=rows)
    exact = defaultdict(set)
    titles = {1: "Atlas", 2: "Beacon", 3: "Odes"}
    for _, book, reader, day, _ in rows:
        if reader is not None and book in titles:
            exact[titles[book], int(day[5:7])].add(reader)
    loads = [lib.book_reader.where("book_reader_id % 3 = 2"), lib.book_reader.where("book_reader_id % 3 < 2"), lib.book_reader.where("book_reader_id % 2 = 0")]
    for order in ((0, 1, 2), (1, 2, 0, 0)):
        store = str(tmp_path / "-".join(map(str, order)))
        for number, load in enumerate(order):
            sketches = interest.add_reader_sketches(spark, store, f"load-{number}", loads[load], lib.book)
        found = interest.monthly_title_readers(sketches).collect()
        assert {(r.title, r.month.month) for r in found} == set(exact)
        for r in found:
            year = set().union(*(exact[r.title, m] for m in range(1, r.month.month + 1) if (r.title, m) in exact))
            for number, expected in ((r.readers, len(exact[r.title, r.month.month])), (r.readers_12_months, len(year))):
                assert abs(number - expected) <= max(1, 0.05 * expected)


def test_alerts_survive_restarts(spark, tmp_path):
    """Returns on the last allowed day are in time, and those a day later are not."""
    events = [(1, "borrow", "2024-01-01"), (1, "return", "2024-01-14"), (2, "borrow", "2024-01-01"), (2, "return", "2024-01-15"), (3, "borrow", "2024-01-01"), (3, "borrow", "2024-01-01"),
              (4, "return", "2024-01-03"), (4, "borrow", "2024-01-03"), (5, "borrow", "2024-01-10"), (6, "borrow", "2024-01-12"), (7, "borrow", "2024-01-24")]
    table = spark.createDataFrame([(i, None, 5, kind, d(day)) for i, kind, day in events], alerts.LOAN_EVENTS_SCHEMA)
    found = []
    for day in sorted({day for _, _, day in events}):
        table.where(F.col("day") == d(day)).write.mode("append").parquet(str(tmp_path / "events"))
        alerts.start_overdue_alerts(alerts.event_source(spark, str(tmp_path / "events")), str(tmp_path / "alerts"), str(tmp_path / "progress")).awaitTermination()
        found.append(sorted(r.book_reader_id for r in spark.read.schema(alerts.ALERTS_SCHEMA).parquet(str(tmp_path / "alerts")).collect()))
    assert found[-1] == [2, 3, 5] and [2, 3] in found  # loan 6 has until the 25th
    assert {tuple(r) for r in spark.read.parquet(str(tmp_path / "alerts")).collect()} == {
        (2, None, 5, d("2024-01-15")), (3, None, 5, d("2024-01-15")), (5, None, 5, d("2024-01-24"))}
