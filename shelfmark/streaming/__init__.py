"""Incremental loan processing with Structured Streaming."""

from shelfmark.streaming.loans import (
    compact_loan_counts,
    current_loan_counts,
    ingest_loans,
    loan_source,
    run_loan_counts,
    run_loan_ingest,
    start_loan_counts,
)

__all__ = [
    "compact_loan_counts",
    "current_loan_counts",
    "ingest_loans",
    "loan_source",
    "run_loan_counts",
    "run_loan_ingest",
    "start_loan_counts",
]
