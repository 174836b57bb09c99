"""Every relational operation on the hand-made library, with results worked out by hand."""

import pytest

from shelfmark.operators import joins
from shelfmark.plans import jobs, operations as ops, reports
from tests.fixture import ROWS, library
from tests.helpers import diff, rows_of, same_rows

EQUAL, MORE, LESS = "равно среднему", "больше на ", "меньше на "
BOOKS = {row[0]: row for row in ROWS["book"]}
BEACON, CINDER, ODES_2019, ODES_2024, GALE = ROWS["new_book"]


def _stock(**changed):
    """The book table with the stock of some books replaced."""
    return [(*row[:5], changed.get(f"b{i}", row[5])) for i, row in BOOKS.items()]


JOINS = {
    "join_composite": (lambda t: ops.join_composite(t.book, t.new_book), [(2, "South", 5), (5, "West", 1), (3, "North", 2)]),
    "join_natural": (lambda t: ops.join_natural(t.book, t.genre, t.publisher), [
        (1, 1, 1, "Atlas", 2016, 0, "Crime", "North"), (1, 2, 2, "Beacon", 2018, 3, "Crime", "South"),
        (2, 1, 3, "Odes", 2019, 4, "Verse", "North"), (2, 2, 4, "Odes", 2020, 6, "Verse", "South"),
        (1, 1, 5, "Cinder", 2018, 2, "Crime", "North"), (1, 2, 6, "Ember", 2015, 0, "Crime", "South"),
        (1, 1, 8, "Fable", 2010, None, "Crime", "North")]),
    "union_mixed_types": (lambda t: ops.union_mixed_types(t.book, t.genre), [("Crime", "2"), ("Verse", "нет")]),
    "add_subtract": (lambda t: ops.add_subtract(t.book, t.new_book), [(2, 3, 5, 8), (5, 2, 1, 3), (3, 4, 2, 6)]),
}

RESULTS = JOINS | {
    "group_count": (lambda t: ops.group_count(t.book_reader), [(1, 2), (2, 2), (3, 1)]),
    "group_distinct": (lambda t: ops.group_distinct(t.book), [(x,) for x in ("Atlas", "Beacon", "Odes", "Cinder", "Ember", "Drift", "Fable")]),
    "group_having": (lambda t: ops.group_having(t.book_reader, 2), [(1, 2), (2, 2)]),
    "max_of_counts": (lambda t: ops.max_of_counts(t.book_reader), [(2,)]),
    # Seven of eight editions have a known stock: 0 + 3 + 4 + 6 + 2 + 0 + 0 = 15.
    "global_average": (lambda t: ops.global_average(t.book), [(round(15 / 7, 6),)]),
    "window_global_avg": (lambda t: ops.window_global_avg(t.book), [(i, row[5], round(15 / 7, 6)) for i, row in BOOKS.items()]),
    "window_partition_avg": (lambda t: ops.window_partition_avg(t.book), [
        (1, "Atlas", 0.0), (2, "Beacon", 3.0), (3, "Odes", 5.0), (4, "Odes", 5.0), (5, "Cinder", 2.0), (6, "Ember", 0.0),
        (7, "Drift", 0.0), (8, "Fable", None)]),
    "top_with_ties": (lambda t: ops.top_with_ties(t.book), [(4, 6)]),
    "table_scan": (lambda t: ops.table_scan(t.reader), ROWS["reader"]),
    "project_literal": (lambda t: ops.project_literal(t.new_book), [(title, None, firm, year, n) for title, firm, year, n in ROWS["new_book"]]),
    "filter_compare": (lambda t: ops.filter_compare(t.book, 1, 2016), [(2, "Beacon", 2018), (5, "Cinder", 2018)]),
    "filter_null": (lambda t: ops.filter_null(t.book_reader).select("book_reader_id"), [(4,)]),
    "filter_computed": (lambda t: ops.filter_computed(t.book_reader), [(2, 1, 2, 15), (3, 2, 1, 20)]),
    "bind_parameters": (lambda t: ops.bind_parameters(t.book.sparkSession, t.book, t.genre, "Verse", 2019), [(4, "Odes", 2020)]),
    "bound_text_is_no_sql": (lambda t: ops.bind_parameters(t.book.sparkSession, t.book, t.genre, "' OR '1' = '1", 0), []),
    "case_when": (lambda t: ops.case_when(t.book, 3), [
        (1, LESS + "3.0"), (2, EQUAL), (3, MORE + "1.0"), (4, MORE + "3.0"), (5, LESS + "1.0"), (6, LESS + "3.0"), (7, LESS + "3.0"), (8, None)]),
    "cte_derived_table": (lambda t: ops.cte_derived_table(t.author, t.book_author, t.book), [("Ames",), ("Bell",)]),
    # The mean 15/7 is rounded to 2 before it is compared.
    "scalar_subquery": (lambda t: ops.scalar_subquery(t.book), [(2, 3), (3, 4), (4, 6)]),
    "abs_value": (lambda t: ops.abs_value(t.book), [(1, 2.0), (2, 1.0), (3, 2.0), (4, 4.0), (5, 0.0), (6, 2.0), (7, 2.0), (8, None)]),
    "join_using": (lambda t: ops.join_using(t.book_reader, t.reader, t.book), [
        (1, "Atlas", "Ива"), (2, "Atlas", "Юна"), (3, "Beacon", "Ива"), (4, "Beacon", "Юна"), (5, "Odes", "Ива")]),
    "join_bridge": (lambda t: ops.join_bridge(t.book_author, t.author, t.book), [
        (1, "Ames", "Atlas"), (2, "Bell", "Atlas"), (3, "Ames", "Ember"), (4, "Ames", "Beacon"), (5, "Cole", "Beacon"),
        (6, "Cole", "Odes"), (7, "Cole", "Fable")]),
    "join_left_unmatched": (lambda t: ops.join_left_unmatched(t.new_book, t.book), [ODES_2024, GALE]),
    "semi_in": (lambda t: ops.semi_in(t.new_book, t.book), [BEACON, CINDER, ODES_2019, ODES_2024]),
    "join_aggregate": (lambda t: ops.join_aggregate(t.book, t.book_reader), [(1, "Atlas", 2), (2, "Beacon", 2), (3, "Odes", 1)]),
    "union_distinct": (lambda t: ops.union_distinct(t.author, t.reader, t.publisher), [
        (x,) for x in ("Ames", "Bell", "Cole", "Dunn", "Ива", "Юна", "Zed", "North", "South", "West")]),
    # Cinder is catalogued under North, not West.
    "except_distinct": (lambda t: ops.except_distinct(t.new_book, t.book, t.publisher), [CINDER[:3], ODES_2024[:3], GALE[:3]]),
    "except_nested": (lambda t: ops.except_nested(t.new_book, t.book), [BEACON, CINDER, ODES_2019, ODES_2024]),
    "insert_select": (lambda t: ops.insert_select(t.book, t.new_book, t.publisher), [*ROWS["book"], (9, "Odes", None, 1, 2024, 3)]),
    "update_from": (lambda t: ops.update_from(t.book, t.new_book), _stock(b2=8, b3=6, b5=3)),
    # The last line of a title in delivery order wins for all its editions.
    "update_by_key": (lambda t: ops.update_by_key(t.book, t.new_book), _stock(b2=5, b3=3, b4=3, b5=1)),
    "append_with_ids": (lambda t: ops.append_with_ids(t.book, t.new_book), [
        (9, *BEACON), (10, *CINDER), (11, *GALE), (12, *ODES_2019), (13, *ODES_2024)]),
}


@pytest.fixture(scope="module")
def tables(spark):
    return library(spark)


@pytest.mark.parametrize("name", RESULTS)
def test_operation(tables, name):
    work, expected = RESULTS[name]
    found = rows_of(work(tables))
    assert same_rows(found, expected), diff(found, expected)


def test_positions_follow_the_order(tables):
    # Newest first, then by title.
    assert rows_of(ops.sort_multi_key(tables.book)) == [(7, 1), (4, 2), (3, 3), (2, 4), (5, 5), (1, 6), (6, 7), (8, 8)]
    # By title, then by label: "больше" comes before "равно".
    assert rows_of(ops.sort_derived(tables.book, 4)) == [
        (1, LESS + "4.0", 1), (2, LESS + "1.0", 2), (5, LESS + "2.0", 3), (7, LESS + "4.0", 4), (6, LESS + "4.0", 5), (8, None, 6),
        (4, MORE + "2.0", 7), (3, EQUAL, 8)]


def test_staged_lines_replace_earlier_ones(spark, tables, tmp_path):
    path = f"{tmp_path}/staging"
    jobs.stage_values(tables.new_book, path)
    jobs.stage_values(library(spark, new_book=[GALE]).new_book, path)
    assert rows_of(jobs.stage_values(tables.new_book.where("title = 'Odes'"), path).orderBy("year_publication")) == [ODES_2019, ODES_2024]


def test_sides_past_the_broadcast_bound_are_shuffled(spark, tables, monkeypatch):
    """With a bound of no rows and Spark's own threshold off, the same rows come from shuffled joins."""
    for module in (ops, reports):
        monkeypatch.setattr(module, "bounded_broadcast", lambda df, *_: joins.bounded_broadcast(df, 0))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for work, expected in JOINS.values():
            result = work(tables)
            plan = result._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" not in plan and "Exchange hashpartitioning" in plan
            assert same_rows(rows_of(result), expected)
        found = reports.catalog_search(tables.book, tables.genre, tables.publisher, "Crime", 2016)
        assert rows_of(found) == [("Beacon", "South", 2018), ("Cinder", "North", 2018)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
