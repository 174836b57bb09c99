"""Parameters and destinations of the ready-made queries, and faithful text loads."""

import pytest

from shelfmark.plans import jobs, queries
from shelfmark.schema import LIBRARY_TABLES
from tests.fixture import library, write_library


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_library(spark, str(tmp_path_factory.mktemp("library")))


def test_search_values_are_arguments(spark, root):
    assert {r.book_id for r in queries.group_having(spark, root, n=2).collect()} == {1, 2}
    assert {r.book_id for r in queries.filter_compare(spark, root, genre_id=2, year=2019).collect()} == {4}
    assert [r.title for r in queries.bind_parameters(spark, root, genre_name="Verse", year=2019).collect()] == ["Odes"]
    assert queries.case_when(spark, root, m=6).where("book_id = 4").first().deviation == queries.case_when(spark, root, m=4).where("book_id = 3").first().deviation


@pytest.mark.parametrize("name", ["stage_values", "cascade_delete", "loan_date_check", "variant_reports", "loan_stream_ingest", "loan_counts_stream", "merge_duplicate_editions"])
def test_a_rerun_into_one_folder_gives_the_same_tables(spark, root, tmp_path, name):
    first = sorted(map(str, getattr(queries, name)(spark, root, out=str(tmp_path)).collect()))
    assert first == sorted(map(str, getattr(queries, name)(spark, root, out=str(tmp_path)).collect()))


def test_text_with_line_breaks_loads_unchanged(spark, tmp_path):
    titles = ["two\nlines", 'quoted "words", and a comma', " spaces ", None, ""]
    lib = library(spark, book=[(i, title, 1, 1, 2020, 1) for i, title in enumerate(titles)])
    for table in LIBRARY_TABLES:
        lib.table(table).write.options(header="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(f"{tmp_path}/text/{table}.csv")
    result = jobs.load_library(spark, f"{tmp_path}/text", f"{tmp_path}/out", fmt="csv")
    assert [r.title for r in result.tables.book.orderBy("book_id").collect()] == titles
    assert set(result.malformed.values()) == {0}


def test_reordered_columns_stop_the_load(spark, tmp_path):
    lib = library(spark)
    for table in LIBRARY_TABLES:
        frame = lib.table(table)
        names = frame.columns[::-1] if table == "new_book" else frame.columns
        frame.select(*names).write.option("header", "true").csv(f"{tmp_path}/text/{table}.csv")
    with pytest.raises(Exception, match="(?i)header"):
        jobs.load_library(spark, f"{tmp_path}/text", f"{tmp_path}/out", fmt="csv")
