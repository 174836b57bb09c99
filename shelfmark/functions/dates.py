"""Loan date parsing and day spans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strict_date(text: Column | str) -> Column:
    """DATE for text that is exactly ``yyyy-MM-dd`` naming a real day, else NULL.

    ``2023-02-30``, ``07.05.2022``, empty text, padded text and ``n/a`` all give NULL.
    """
    text = F.col(text) if isinstance(text, str) else text
    # The pattern fixes the shape (``\z`` also rejects a final line end); the cast then rejects impossible days such as
    # February 30th. A plain cast is cheaper per row than a formatted parse.
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def inclusive_days(start: Column | str, end: Column | str) -> Column:
    """Days from ``start`` to ``end`` counting both end days; a same-day span is 1."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return (F.datediff(end, start) + F.lit(1)).cast("int")
