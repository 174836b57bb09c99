"""Whole-table replacement and versioned snapshots.

Plain Parquet tables cannot be updated in place, and a table cannot be
overwritten while the same plan reads it. A change to the catalogue is therefore
computed from one snapshot and written as the next one. A small commit log,
appended only after every output of a version is written, makes the change
idempotent: a job stopped at any point and started again recomputes from the
prior committed snapshot, and a change that was already committed is not applied
a second time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("change_id", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the whole table at ``path``, replacing earlier contents.

    ``df`` must not read from ``path`` itself; use :class:`SnapshotStore` for a
    table that is computed from its own previous contents.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class SnapshotStore:
    """Versioned snapshots of one table below ``root``.

    Layout: ``<root>/<part>/version=<n>`` for the table and its side outputs,
    and ``<root>/_commits`` for the commit log.
    """

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    def path(self, version: int, part: str = "table") -> str:
        return f"{self.root}/{part}/version={version:06d}"

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/_commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def latest_version(self) -> int | None:
        commits = self._commits()
        if commits is None:
            return None
        return commits.agg(F.max("version")).first()[0]

    def committed_version(self, change_id: str) -> int | None:
        commits = self._commits()
        if commits is None:
            return None
        return commits.where(F.col("change_id") == change_id).agg(F.min("version")).first()[0]

    def change_of(self, version: int) -> str | None:
        """The change id committed as ``version``."""
        commits = self._commits()
        if commits is None:
            return None
        row = commits.where(F.col("version") == version).select("change_id").first()
        return None if row is None else row[0]

    def read(self, version: int | None = None, part: str = "table") -> DataFrame:
        if version is None:
            version = self.latest_version()
        if version is None:
            if part != "table" or self.base is None:
                raise LookupError(f"no committed snapshot under {self.root}")
            return self.base
        return self.spark.read.parquet(self.path(version, part))

    def apply(
        self,
        change_id: str,
        change: Callable[[DataFrame], dict[str, DataFrame | Callable[[DataFrame, DataFrame], DataFrame]]],
    ) -> tuple[int, bool]:
        """Apply ``change`` once; returns the version that holds its result and whether this call made it.

        ``change_id`` is the caller's name for the change, such as a delivery number. Content
        cannot tell a change that is sent again from a new one that happens to be equal.

        ``change`` maps the prior snapshot to the outputs of the next version; the
        ``"table"`` entry is the next snapshot, other entries are side outputs.
        A side output may be a function of (prior, written next snapshot), so that
        it reads the stored table instead of recomputing it.
        """
        done = self.committed_version(change_id)
        if done is not None:
            return done, False
        prior = self.latest_version()
        version = 0 if prior is None else prior + 1
        prior_table = self.read(prior)
        outputs = change(prior_table)
        outputs["table"].write.mode("overwrite").parquet(self.path(version))
        written = self.spark.read.parquet(self.path(version))
        sides = {part: (frame(prior_table, written) if callable(frame) else frame)
                 for part, frame in outputs.items() if part != "table"}
        if sides:
            # Side outputs are independent of each other; write them side by side.
            with ThreadPoolExecutor(max_workers=len(sides)) as pool:
                list(pool.map(lambda item: item[1].write.mode("overwrite").parquet(self.path(version, item[0])),
                              sides.items()))
        commit = self.spark.createDataFrame(
            [(version, change_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")
        return version, True
