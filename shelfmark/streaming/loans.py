"""Loan records arriving as files.

Both streams read the loan files with their declared schema and treat rows
sharing a ``book_reader_id`` as one loan, wherever and whenever the copies
arrive. De-duplication is a streaming ``dropDuplicates`` on the loan id: its
state is hash-partitioned by id across the state store (RocksDB when the
session is configured for it), so it holds one small entry per loan spread
over all executors. No watermark bounds that state, because copies may arrive
arbitrarily late and must still be recognised.

Progress lives in the checkpoint folder: offsets, state and (for the file
sink) its commit log. A query stopped at any point and started again with the
same checkpoint neither loses nor repeats a loan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmark.operators.loans import parse_loan_dates
from shelfmark.schema import BOOK_READER, BOOK_READER_RAW
from shelfmark.sources.snapshots import SnapshotStore


def loan_source(spark: SparkSession, folder: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the loan files in ``folder`` (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(BOOK_READER_RAW)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def ingest_loans(raw: DataFrame) -> DataFrame:
    """Typed loans, each loan once: DATE columns, invalid date text as NULL."""
    cols = [f.name for f in BOOK_READER.fields]
    return parse_loan_dates(raw.dropDuplicates(["book_reader_id"])).select(*cols)


def run_loan_ingest(raw: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each new loan to the typed loans table at ``table`` (a Parquet file sink).

    The file sink commits each micro-batch in its own log, so with the
    checkpoint it is exactly-once across restarts.
    """
    writer = (ingest_loans(raw).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table)


def _loan_counts(raw: DataFrame) -> DataFrame:
    return (raw.select("book_reader_id", "book_id").dropDuplicates(["book_reader_id"])
            .where(F.col("book_id").isNotNull())
            .groupBy("book_id").agg(F.count(F.lit(1)).alias("loans")))


def start_loan_counts(raw: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep running loan counts per book in ``table``.

    The aggregation runs in update mode: each micro-batch emits only the books
    whose count changed, with their new totals, and writes them to
    ``<table>/batch_id=<n>``. Re-running a batch after a failure overwrites its
    own folder, so the log is idempotent; :func:`current_loan_counts` reads the
    latest total per book.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    writer = (_loan_counts(raw).writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


COUNTS_LOG_SCHEMA = "book_id bigint, loans bigint, batch_id bigint"


def _compactions(spark: SparkSession, table: str) -> SnapshotStore:
    # Hidden folder (leading underscore): Spark's listing of the log skips it.
    empty = spark.createDataFrame([], "book_id bigint, loans bigint")
    return SnapshotStore(spark, f"{table}/_compacted", base=empty)


def _covered_batch(store: SnapshotStore) -> tuple[int | None, int]:
    """The latest compaction version and the last batch id it covers (-1 if none)."""
    version = store.latest_version()
    if version is None:
        return None, -1
    change_id = store.change_of(version)
    return version, int(change_id.split("-", 1)[1])


def current_loan_counts(spark: SparkSession, table: str) -> DataFrame:
    """``book_id, loans``: the latest running count of every book in the counts log.

    It reads the latest compacted snapshot, if any, and only the batch folders
    written after it (the batch id is a partition column, so older folders are
    pruned rather than read).
    """
    version, covered = _covered_batch(_compactions(spark, table))
    log = spark.read.schema(COUNTS_LOG_SCHEMA).parquet(table).where(F.col("batch_id") > covered)
    if version is not None:
        snapshot = _compactions(spark, table).read(version).withColumn("batch_id", F.lit(covered).cast("long"))
        log = snapshot.unionByName(log)
    return log.groupBy("book_id").agg(F.max_by("loans", "batch_id").alias("loans"))


def compact_loan_counts(spark: SparkSession, table: str) -> int:
    """Fold every batch written so far into one snapshot of current counts.

    Returns the last batch id covered. The compaction is a committed snapshot
    version, so a stopped compaction leaves readers on the previous one, and a
    repeated compaction of the same batches is a no-op. Batch folders are kept.
    """
    store = _compactions(spark, table)
    _, covered = _covered_batch(store)
    newest = spark.read.schema(COUNTS_LOG_SCHEMA).parquet(table).agg(F.max("batch_id")).first()[0]
    if newest is None or newest <= covered:
        return covered
    current = current_loan_counts(spark, table)
    store.apply(f"upto-{newest}", lambda prior: {"table": current})
    return newest


def run_loan_counts(raw: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Process every available loan file, then return the current counts."""
    start_loan_counts(raw, table, checkpoint).awaitTermination()
    return current_loan_counts(raw.sparkSession, table)


# Reference SQL (DuckDB) for the final results once all loan files are consumed.
LOAN_STREAM_INGEST_SQL = """
SELECT DISTINCT book_reader_id, book_id, reader_id,
  CASE WHEN regexp_full_match(borrow_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN try_strptime(borrow_date, '%Y-%m-%d')::DATE END AS borrow_date,
  CASE WHEN regexp_full_match(return_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN try_strptime(return_date, '%Y-%m-%d')::DATE END AS return_date
FROM book_reader
"""

LOAN_COUNTS_STREAM_SQL = """
SELECT book_id, count(DISTINCT book_reader_id) AS loans FROM book_reader
WHERE book_id IS NOT NULL GROUP BY book_id
"""
