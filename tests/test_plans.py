"""Physical plans: filters reach the scans, no Python UDFs, no single-task windows."""

import contextlib
import io
import re

import pytest

from shelfmark.plans import queries

PLAIN_PLAN_QUERIES = [
    "catalog_search", "long_loans", "author_stockouts", "most_borrowed", "stock_vs_average",
    "stock_vs_average_by_title", "window_global_avg", "window_partition_avg", "group_count",
    "check_keys", "batch_new", "batch_existing", "delivery_classification", "anti_not_in",
    "insert_select", "update_from", "update_by_key", "before_after",
]


def plan_text(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize("name", PLAIN_PLAN_QUERIES)
def test_no_python_udf_and_no_unpartitioned_window(spark, data_dir, name):
    text = plan_text(getattr(queries, name)(spark, f"{data_dir}/sf0.001"), "extended")
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    # A window spec that starts with its frame has neither partition nor order keys.
    assert not re.search(r"windowspecdefinition\(specifiedwindowframe", text)


def test_catalog_search_pushes_filters_into_scans(spark, data_dir):
    text = plan_text(queries.catalog_search(spark, f"{data_dir}/sf0.001"))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(year_publication,2016\)", text)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(genre_name,Детектив\)", text)
    assert "ReadSchema: struct<book_id:bigint,title:string,genre_id:bigint,publisher_id:bigint,year_publication:int>" in text


def test_long_loans_reads_only_needed_columns(spark, data_dir):
    text = plan_text(queries.long_loans(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<book_id:bigint,title:string>" in text
    assert "ReadSchema: struct<reader_id:bigint,reader_name:string>" in text


def test_fixed_dimensions_are_broadcast(spark, data_dir):
    text = plan_text(queries.stock_vs_average(spark, f"{data_dir}/sf0.001"))
    assert text.count("BroadcastHashJoin") >= 2


SKEW_TEST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def small_skew_thresholds(spark):
    saved = {k: spark.conf.get(k, None) for k in SKEW_TEST_CONF}
    for k, v in SKEW_TEST_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_book_partition_is_split(spark, small_skew_thresholds):
    from pyspark.sql import functions as F

    from shelfmark.plans import reports

    # Generated loans: one book holds a third of them, as a reading-room copy might.
    n = 30000
    loans = spark.range(n).select(
        F.col("id").alias("book_reader_id"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 997 + 2).alias("book_id"),
        (F.col("id") % 50 + 1).alias("reader_id"),
        F.lit("2024-01-01").alias("borrow_date"), F.lit("2024-02-01").alias("return_date"))
    book = spark.range(1, 1000).select(F.col("id").alias("book_id"), F.concat(F.lit("T"), F.col("id")).alias("title"))
    reader = spark.range(1, 51).select(F.col("id").alias("reader_id"),
                                       F.concat(F.lit("R"), F.col("id")).alias("reader_name"))
    df = reports.long_loans(loans, book, reader)
    rows = df.collect()
    assert len(rows) == n and sum(1 for r in rows if r.title == "T1") == n // 3
    assert "SortMergeJoin(skew=true)" in plan_text(df, "simple")
