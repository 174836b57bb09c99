"""Every query against its reference SQL (DuckDB) on generated and on irregular tables."""

import pytest

from shelfmark.plans import circulation, editions, jobs, operations, queries, reports
from shelfmark.streaming import loans as stream_loans
from tests.helpers import diff, duckdb_rows, rows_of, same_rows

SQL_MODULES = (reports, operations, jobs, stream_loans, circulation, editions)

NAMES = [
    "catalog_search", "catalog_search_labeled", "long_loans", "project_alias", "author_stockouts", "most_borrowed",
    "stock_vs_average", "stock_vs_average_by_title", "restock_merge", "restock_merge_by_edition",
    "restock_overwrite", "restock_overwrite_by_edition", "batch_existing", "batch_new",
    "delivery_classification", "library_load", "library_entry", "variant_reports", "loan_date_check",
    "loan_stream_ingest", "loan_counts_stream", "replace_table", "stage_values", "table_scan",
    "insert_select", "update_from", "update_by_key", "append_with_ids", "before_after", "check_keys",
    "cascade_delete", "project_literal", "filter_compare", "filter_null", "filter_computed",
    "bind_parameters", "case_when", "cte_derived_table", "scalar_subquery", "join_using", "join_bridge",
    "join_composite", "join_natural", "join_left_unmatched", "anti_not_in", "semi_in", "join_aggregate",
    "lookup_key", "group_count", "group_distinct", "group_having", "max_of_counts", "global_average",
    "window_global_avg", "window_partition_avg", "sort_multi_key", "sort_derived", "top_with_ties",
    "union_distinct", "union_mixed_types", "except_distinct", "except_nested", "date_span_days",
    "round_half_away", "abs_value", "add_subtract", "concat_number", "overdue_loans", "reader_activity",
    "title_stock", "peak_loans", "circulation_history", "loan_survival", "merge_duplicate_editions",
]


def reference_sql(name: str) -> str:
    constant = f"{name.upper()}_SQL"
    for module in SQL_MODULES:
        if hasattr(module, constant):
            return getattr(module, constant)
    raise LookupError(constant)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_dir, tables, name):
    root = f"{data_dir}/{tables}"
    actual = rows_of(getattr(queries, name)(spark, root))
    expected = duckdb_rows(root, reference_sql(name))
    assert same_rows(actual, expected), diff(actual, expected)


@pytest.mark.parametrize("name", ["long_loans", "catalog_search", "most_borrowed", "author_stockouts",
                                  "stock_vs_average", "sort_multi_key"])
def test_order_matches_reference_sql(spark, data_dir, name):
    root = f"{data_dir}/sf0.001"
    actual = rows_of(getattr(queries, name)(spark, root))
    expected = duckdb_rows(root, reference_sql(name))
    # Ties are left open, so compare the order of the sort keys only.
    keys = {"long_loans": lambda r: (r[0], -r[2]), "catalog_search": lambda r: (-r[2], r[0]),
            "most_borrowed": lambda r: (r[0], r[1], -r[2]), "author_stockouts": lambda r: r[0],
            "stock_vs_average": lambda r: (r[0], r[3]), "sort_multi_key": lambda r: r[1]}[name]
    assert [keys(r) for r in actual] == [keys(r) for r in expected]
