"""Alerts for loans that are not returned in time, raised while loan events arrive.

An event is a row ``book_reader_id, book_id, reader_id, kind, day`` with the kind ``borrow`` or
``return``. A loan's events form a session that stays open after each of them until noon of the
last allowed day. A return in time falls into the session of the borrowing. A session that closes
without one is an overdue loan, and the next day's events close it. Spark keeps one small state
per open session and drops it when the session closes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

LOAN_EVENTS_SCHEMA = "book_reader_id long, book_id long, reader_id long, kind string, day date"
ALERTS_SCHEMA = "book_reader_id long, book_id long, reader_id long, alert_date date"


def overdue_loans_stream(events: DataFrame, allowed_days: int = 14) -> DataFrame:
    """One alert per loan that is not returned within ``allowed_days``, counting the first day.

    Events must arrive in order of their day; within a day any order will do, and events may be
    repeated. An alert is raised once an event of its ``alert_date`` or a later day has arrived.
    """
    timed = events.withColumn("at", F.col("day").cast("timestamp")).withWatermark("at", "0 seconds")
    borrowed = F.col("kind") == "borrow"
    sessions = timed.groupBy("book_reader_id", F.session_window("at", f"{allowed_days - 1} days 12 hours").alias("open")).agg(
        F.max(F.when(borrowed, F.col("book_id"))).alias("book_id"), F.max(F.when(borrowed, F.col("reader_id"))).alias("reader_id"),
        F.count_if(borrowed).alias("borrowings"), F.count_if(~borrowed).alias("returns"))
    return sessions.where("borrowings > 0 AND returns = 0").select("book_reader_id", "book_id", "reader_id", F.date_add(F.to_date("open.start"), allowed_days).alias("alert_date"))


def start_overdue_alerts(events: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append alerts to the Parquet table at ``table``; started again with its checkpoint, none is lost or repeated."""
    writer = overdue_loans_stream(events).writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table)


def event_source(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the event files that arrive in ``folder``."""
    return spark.readStream.schema(LOAN_EVENTS_SCHEMA).parquet(folder)
