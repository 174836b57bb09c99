"""Reports and changes on the hand-made library, with results worked out by hand."""

from shelfmark.operators import changes
from shelfmark.operators.keys import cascade_delete
from shelfmark.plans import operations, reports
from tests.fixture import library


def test_catalog_search_bound_is_exclusive_and_sorted(spark):
    lib = library(spark)
    out = reports.catalog_search(lib.book, lib.genre, lib.publisher, "Crime", 2016).collect()
    assert [tuple(r) for r in out] == [("Beacon", "South", 2018), ("Cinder", "North", 2018)]


def test_catalog_search_labeled_uses_headings(spark):
    lib = library(spark)
    out = reports.catalog_search_labeled(lib.book, lib.genre, lib.publisher, "Crime", 2016)
    assert out.columns == ["Название", "Издательство", "Год"]
    assert out.count() == 2


def test_long_loans_counts_both_end_days(spark):
    lib = library(spark)
    out = reports.long_loans(lib.book_reader, lib.book, lib.reader).collect()
    # 14 days is out, 15 is in; the February span crosses a leap day; the open loan is ignored.
    assert [tuple(r) for r in out] == [("Atlas", "Юна", 15), ("Beacon", "Ива", 20)]


def test_author_stockouts(spark):
    lib = library(spark)
    out = reports.author_stockouts(lib.author, lib.book_author, lib.book).collect()
    assert [tuple(r) for r in out] == [("Ames", "2"), ("Bell", "1"), ("Cole", "нет")]


def test_most_borrowed_keeps_ties(spark):
    lib = library(spark)
    out = reports.most_borrowed(lib.book_reader, lib.book, lib.publisher).collect()
    assert [tuple(r) for r in out] == [("Atlas", "North", 2016, 2), ("Beacon", "South", 2018, 2)]


def test_stock_vs_average_rounds_joined_mean(spark):
    lib = library(spark)
    out = reports.stock_vs_average(lib.book, lib.genre, lib.publisher).collect()
    got = sorted((r.title, r.deviation or "") for r in out)
    # Mean of the joined editions is 15/6 = 2.5, rounded away from zero to 3; Drift has no genre.
    assert got == sorted([
        ("Atlas", "меньше на 3.0"), ("Beacon", "равно среднему"), ("Cinder", "меньше на 1.0"),
        ("Ember", "меньше на 3.0"), ("Fable", ""), ("Odes", "больше на 1.0"), ("Odes", "больше на 3.0"),
    ])


def test_stock_vs_average_sorted_by_title_then_label(spark):
    lib = library(spark)
    out = reports.stock_vs_average(lib.book, lib.genre, lib.publisher).collect()
    keys = [(r.title, r.deviation) for r in out]
    assert keys == sorted(keys, key=lambda k: (k[0], "" if k[1] is None else k[1]))


def test_stock_vs_average_by_title(spark):
    lib = library(spark)
    out = reports.stock_vs_average_by_title(lib.book, lib.genre, lib.publisher).collect()
    # Whole-table mean 15/7 rounds to 2; both Odes editions are above and average (2 + 4) / 2.
    assert sorted(tuple(r) for r in out) == sorted([
        ("Atlas", "Crime", "North", "меньше на 2.0"), ("Ember", "Crime", "South", "меньше на 2.0"),
        ("Beacon", "Crime", "South", "больше на 1.0"), ("Cinder", "Crime", "North", "равно среднему"),
        ("Odes", "Verse", "North", "больше на 3.0"), ("Odes", "Verse", "South", "больше на 3.0"),
    ])


def test_by_title_gap_written_in_shortest_form(spark):
    lib = library(spark, book=[
        (1, "T", 1, 1, 2000, 0), (2, "T", 1, 1, 2001, 1), (3, "T", 1, 1, 2002, 1),
        (4, "U", 1, 1, 2000, 10), (5, "U", 1, 1, 2001, 11), (6, "V", 1, 1, 2000, 2),
    ])
    out = reports.stock_vs_average_by_title(lib.book, lib.genre, lib.publisher).collect()
    # Mean 25/6 rounds to 4: T gaps 4, 3, 3 average 3.3333; U gaps 6, 7 average 6.5.
    assert sorted(r.deviation for r in out) == sorted(
        ["меньше на 3.3333", "больше на 6.5", "меньше на 2.0"])


def test_restock_merge(spark):
    lib = library(spark)
    result = changes.restock_merge(lib.book, lib.new_book, lib.publisher)
    after = {r.book_id: tuple(r) for r in result.book.collect()}
    assert after[2][5] == 8 and after[3][5] == 6 and after[5][5] == 3
    assert after[4][5] == 6 and after[1][5] == 0
    assert after[9] == (9, "Odes", None, 1, 2024, 3)
    assert len(after) == 9
    assert [tuple(r) for r in result.rejects.collect()] == [("Gale", "Nowhere", 2024, 1)]


def test_restock_merge_sums_repeated_lines(spark):
    lines = [("Beacon", "South", 2018, 5), ("Beacon", "South", 2018, 5), ("Beacon", "X", 2018, None),
             ("Gale", "North", 2024, 1), ("Gale", "North", 2024, 1)]
    lib = library(spark, new_book=lines)
    after = {r.book_id: tuple(r) for r in changes.restock_merge(lib.book, lib.new_book, lib.publisher).book.collect()}
    assert after[2][5] == 13
    # Unmatched repeats each append a row.
    assert after[9] == (9, "Gale", None, 1, 2024, 1) and after[10] == (10, "Gale", None, 1, 2024, 1)


def test_restock_merge_null_amounts_give_null_stock(spark):
    lib = library(spark, new_book=[("Beacon", "South", 2018, None)])
    after = {r.book_id: r.available_numbers for r in
             changes.restock_merge(lib.book, lib.new_book, lib.publisher).book.collect()}
    assert after[2] is None


def test_restock_merge_by_edition_needs_publisher(spark):
    lib = library(spark, new_book=[("Cinder", "West", 2018, 1), ("Cinder", "North", 2018, 4)])
    result = changes.restock_merge(lib.book, lib.new_book, lib.publisher, changes.EDITION)
    after = {r.book_id: tuple(r) for r in result.book.collect()}
    assert after[5][5] == 6
    assert after[9] == (9, "Cinder", None, 3, 2018, 1)


def test_restock_overwrite(spark):
    lib = library(spark)
    result = changes.restock_overwrite(lib.book, lib.new_book, lib.publisher)
    after = {r.book_id: tuple(r) for r in result.book.collect()}
    assert after[2][5] == 5
    assert after[5][5] == 2 and after[3][5] == 4
    assert after[9] == (9, "Cinder", None, 3, 2018, 1)
    assert after[10] == (10, "Odes", None, 1, 2019, 2)
    assert after[11] == (11, "Odes", None, 1, 2024, 3)
    assert [tuple(r) for r in result.rejects.collect()] == [("Gale", "Nowhere", 2024, 1)]


def test_restock_overwrite_last_line_wins(spark):
    lines = [("Beacon", "South", 2018, 7), ("Beacon", "South", 2018, 2), ("Beacon", None, 2018, 9)]
    lib = library(spark, new_book=lines)
    # Only (Beacon, South, 2018) is catalogued; the NULL publisher line makes Beacon a new title.
    split = changes.split_delivery(lib.new_book, lib.book, lib.publisher)
    assert split.existing.count() == 0
    lines = [("Beacon", "South", 2018, 7), ("Beacon", "South", 2018, 2)]
    lib = library(spark, new_book=lines)
    after = {r.book_id: r.available_numbers for r in
             changes.restock_overwrite(lib.book, lib.new_book, lib.publisher).book.collect()}
    assert after[2] == 7


def test_restock_overwrite_by_edition_never_reappends(spark):
    lib = library(spark)
    result = changes.restock_overwrite_by_edition(lib.book, lib.new_book, lib.publisher)
    after = {r.book_id: tuple(r) for r in result.book.collect()}
    # Beacon and Odes 2019 are catalogued: every Odes edition takes 2, Beacon takes 5.
    assert after[2][5] == 5 and after[3][5] == 2 and after[4][5] == 2
    assert after[9] == (9, "Cinder", None, 3, 2018, 1)
    assert after[10] == (10, "Odes", None, 1, 2024, 3)
    assert len(after) == 10


def test_batch_split(spark):
    lib = library(spark)
    split = changes.split_delivery(lib.new_book, lib.book, lib.publisher)
    assert [r.title for r in split.existing.collect()] == ["Beacon"]
    assert sorted(r.title for r in split.new.collect()) == ["Cinder", "Gale", "Odes", "Odes"]


def test_batch_split_covers_every_distinct_line(spark):
    lines = [("Odes", "North", 2019, 2), ("Odes", "North", 2019, 2), (None, "North", 2019, 1),
             ("Beacon", "South", 2018, 5), ("Gale", None, None, None)]
    lib = library(spark, new_book=lines)
    split = changes.split_delivery(lib.new_book, lib.book, lib.publisher)
    existing = {tuple(r) for r in split.existing.collect()}
    new = {tuple(r) for r in split.new.collect()}
    assert existing | new == set(lines) and not existing & new
    assert (None, "North", 2019, 1) in existing


def test_delivery_classification(spark):
    lines = [("Beacon", "South", 2018, 5), ("Beacon", "South", 2018, 5),
             ("Cinder", "West", 2018, 1), ("Gale", "Nowhere", 2024, 1)]
    lib = library(spark, new_book=lines)
    out = {r.title: (r.copies, r["class"], r.publisher_id)
           for r in changes.classify_delivery(lib.new_book, lib.book, lib.publisher).collect()}
    assert out == {"Beacon": (2, "existing", 2), "Cinder": (1, "new", 3), "Gale": (1, "rejected", None)}


def test_lookup_takes_lowest_id_of_a_repeated_name(spark):
    lib = library(spark, publisher=[(5, "North"), (1, "North"), (2, "South"), (3, None)])
    out = {r.publisher_name: r.publisher_id for r in changes.resolve_publisher(lib.new_book, lib.publisher).collect()}
    assert out["North"] == 1 and out["South"] == 2 and out["Nowhere"] is None


def test_cascade_delete_two_levels(spark):
    lib = library(spark)
    kept, removed = cascade_delete(lib.publisher, lib.book, lib.book_author, lib.book_reader, [2])
    assert sorted(r.book_id for r in kept["book"].collect()) == [1, 3, 5, 7, 8]
    assert sorted(r.book_author_id for r in kept["book_author"].collect()) == [1, 2, 6, 7]
    assert sorted(r.book_reader_id for r in kept["book_reader"].collect()) == [1, 2, 5]
    listing = sorted(tuple(r) for r in removed.collect())
    assert ("publisher", 2) in listing and ("book_reader", 3) in listing and len(listing) == 9


def test_not_in_is_null_aware(spark):
    lib = library(spark)
    assert {r.book_id for r in operations.anti_not_in(lib.book, lib.book_author).collect()} == {4, 5, 7}
    with_null = library(spark, book_author=[(1, 1, 1), (2, None, 2)])
    assert operations.anti_not_in(with_null.book, with_null.book_author).count() == 0
    empty = library(spark, book_author=[])
    assert operations.anti_not_in(empty.book, empty.book_author).count() == 8


def test_scalar_reports_on_empty_tables(spark):
    lib = library(spark, book=[], book_reader=[])
    assert operations.global_average(lib.book).first().avg_stock is None
    assert operations.max_of_counts(lib.book_reader).first().max_loans is None
    assert operations.top_with_ties(lib.book).count() == 0
    assert reports.most_borrowed(lib.book_reader, lib.book, lib.publisher).count() == 0
    ids = operations.append_with_ids(lib.book, lib.new_book)
    assert sorted(r.book_id for r in ids.collect()) == [1, 2, 3, 4, 5]


def test_malformed_dates_are_null(spark):
    loans = [(1, 1, 1, "2023-02-30", "2023-03-01"), (2, 1, 1, "07.05.2022", None), (3, 1, 1, "", "n/a"),
             (4, 1, 1, "2024-01-10", "2024-01-01"), (5, 1, 1, "2024-01-01", "2024-01-01"),
             (5, 1, 1, "2024-01-01", "2024-01-01")]
    lib = library(spark, book_reader=loans)
    spans = {r.book_reader_id: r.days for r in operations.date_span_days(lib.book_reader).collect()}
    assert spans == {4: -8, 5: 1}
    from shelfmark.plans.jobs import loan_problems
    problems = sorted((r.book_reader_id, r.problem) for r in loan_problems(lib.book_reader).collect())
    assert problems == [(1, "bad_borrow_date"), (2, "bad_borrow_date"), (3, "bad_borrow_date"),
                        (3, "bad_return_date"), (4, "return_before_borrow")]


def test_check_keys_finds_duplicates_and_orphans(spark):
    lib = library(spark, book_author=[(1, 1, 1), (1, 2, 9), (3, None, 1)],
                  book_reader=[(7, 99, 1, "2024-01-01", None), (7, 99, 1, "2024-01-01", None)])
    out = {(r.table_name, r.column_name, r.key_value, r.problem): r.rows
           for r in operations.check_keys({n: lib.table(n) for n in
                                           ["genre", "publisher", "author", "reader", "book", "book_author",
                                            "book_reader"]}).collect()}
    assert out[("book_author", "book_author_id", 1, "duplicate")] == 2
    assert out[("book_author", "author_id", 9, "orphan")] == 1
    assert out[("book_reader", "book_reader_id", 7, "duplicate")] == 2
    assert out[("book_reader", "book_id", 99, "orphan")] == 2
    assert not any(k[2] is None for k in out)


def test_labels(spark):
    labels = {r.book_id: r.label for r in operations.concat_number(
        library(spark, book=[(1, "A", 1, 1, 2000, -1), (2, "B", 1, 1, 2000, None)]).book).collect()}
    assert labels == {1: "больше на -1.0", 2: None}
    rounded = {r.title: r.rounded_avg for r in operations.round_half_away_by_title(library(spark, book=[
        (1, "A", 1, 1, 2000, 2), (2, "A", 1, 1, 2000, 3), (3, "B", 1, 1, 2000, -2), (4, "B", 1, 1, 2000, -3),
    ]).book).collect()}
    assert rounded == {"A": 3.0, "B": -3.0}


def test_overdue_loans_as_of_latest_borrow(spark):
    lib = library(spark)
    out = [tuple(r) for r in reports.overdue_loans(lib.book_reader, lib.book, lib.reader).collect()]
    # The latest borrow is 2024-04-01; the open loan from 2024-03-01 has been out 32 days.
    assert [(r[0], r[1], r[2], str(r[3]), r[4]) for r in out] == [(4, "Beacon", "Юна", "2024-03-01", 32)]
    later = reports.overdue_loans(lib.book_reader, lib.book, lib.reader, max_days=40).count()
    assert later == 0


def test_reader_activity(spark):
    lib = library(spark)
    out = {r.reader_id: (r.loans, r.open_loans, str(r.first_borrow), str(r.last_borrow))
           for r in reports.reader_activity(lib.book_reader, lib.reader).collect()}
    assert out == {1: (3, 0, "2024-01-01", "2024-04-01"), 2: (2, 1, "2024-01-01", "2024-03-01")}


def test_title_stock(spark):
    lib = library(spark)
    out = {r.title: (r.editions, r.copies, r.out_of_stock, r.unknown_stock)
           for r in reports.title_stock(lib.book).collect()}
    assert out["Odes"] == (2, 10, 0, 0)
    assert out["Fable"] == (1, None, 0, 1)
    assert out["Atlas"] == (1, 0, 1, 0)


def test_before_after_sees_moved_nulls_and_each_change(spark):
    schema = "book_id long, title string, genre_id long, publisher_id long, year_publication int, " \
             "available_numbers int"
    before = spark.createDataFrame([(1, "A", None, 5, 2000, 1), (2, "B", 1, 1, 2000, 2), (3, "C", 1, 1, 2000, 3),
                                    (4, None, 1, 1, None, None)], schema)
    after = spark.createDataFrame([(1, "A", 5, None, 2000, 1), (2, "B", 1, 1, 2000, 2), (4, None, 1, 1, None, None),
                                   (5, "E", None, 2, 2024, 7)], schema)
    out = {r.book_id: tuple(r)[1:] for r in changes.before_after(before, after).collect()}
    # Book 1 only swaps which id is NULL; book 2 and book 4 are unchanged.
    assert out == {1: ("changed", 1, 1), 3: ("removed", 3, None), 5: ("added", None, 7)}
