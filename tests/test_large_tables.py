"""Large tables are grouped by key in partitions that keep their number of rows as the table grows."""

import pytest

from shelfmark.operators import keys, loans
from tests.fixture import library
from tests.helpers import rows_of
from tests.test_plans import plan_text


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(keys, "TASK_ROWS", 100)


def test_repeated_keys(spark, small_tasks):
    found = keys.duplicate_keys(spark.range(1000).union(spark.range(1)), "id")
    assert rows_of(found) == [(0, 2)]
    assert found.rdd.getNumPartitions() == 10


def test_orphan_keys(spark, small_tasks):
    found = keys.orphan_keys(spark.range(1003), "id", spark.range(1000), "id")
    assert sorted(rows_of(found)) == [(1000, 1), (1001, 1), (1002, 1)]
    assert found.rdd.getNumPartitions() == 10


@pytest.mark.parametrize("read", [loans.typed_loans, loans.valid_loans])
def test_copies_of_loans(spark, monkeypatch, read):
    table = library(spark).book_reader
    expected = sorted(map(str, rows_of(read(table))))
    monkeypatch.setattr(keys, "TASK_ROWS", 1)
    spread = read(table.union(table))
    assert "REPARTITION_BY_NUM" in plan_text(spread)
    assert sorted(map(str, rows_of(spread))) == expected
