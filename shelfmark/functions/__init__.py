"""Column expressions shared by the reports and jobs."""

from shelfmark.functions.dates import inclusive_days, strict_date

__all__ = [
    "inclusive_days",
    "strict_date",
]
