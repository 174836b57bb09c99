"""Relational building blocks composed by the reports and jobs."""

from shelfmark.operators.joins import bounded_broadcast, natural_join, not_in
from shelfmark.operators.loans import distinct_loans, loan_counts, parse_loan_dates, typed_loans
from shelfmark.operators.keys import append_with_ids, cascade_delete, check_keys

__all__ = [
    "append_with_ids",
    "bounded_broadcast",
    "cascade_delete",
    "check_keys",
    "distinct_loans",
    "loan_counts",
    "natural_join",
    "not_in",
    "parse_loan_dates",
    "typed_loans",
]
