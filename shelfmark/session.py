"""Session settings and the shared folder that jobs write into.

Jobs that materialise data (snapshots, checkpoints, stream state) write below
the folder named by ``spark.checkpoint.dir``. On a cluster that must be a shared
file system; the library never falls back to a machine-local folder there.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that the plans in this package are designed for. AQE re-plans joins
# from measured shuffle sizes, splits skewed partitions (hot books, readers and
# titles) and coalesces small partitions after filters.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Checkpoints written by the distributed numbering are removed once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Additional settings for a large cluster reading on the order of 100 TB. Shuffles start
# with many partitions and AQE coalesces them towards the advisory size, so a stage
# over the loan table neither spills from oversized partitions nor drowns in tiny ones.
# Hot partitions above the skew threshold are split at run time.
CLUSTER_CONF: dict[str, str] = {
    **RECOMMENDED_CONF,
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "shelfmark") -> SparkSession:
    """A local session for development and tests, with the recommended settings."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    It is ``spark.checkpoint.dir`` when the cluster sets it. Only a local session
    without that setting gets a fresh folder of its own, which also becomes the
    checkpoint folder so that ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    folder = tempfile.mkdtemp(prefix="shelfmark-")
    sc.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/shelfmark-runs/{job}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Let Spark's Python workers import this package when it is not installed for them.

    The package is sent along with the application, once per session, unless it lies
    in a folder that workers search anyway (an installed package or PYTHONPATH).
    """
    package = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package)
    searched = [os.path.abspath(p) for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
    if parent in searched or os.path.basename(parent) in ("site-packages", "dist-packages"):
        return
    if getattr(spark.sparkContext, "_shelfmark_shipped", False):
        return
    folder = os.path.realpath(tempfile.mkdtemp(prefix="shelfmark-package-"))
    archive = shutil.make_archive(os.path.join(folder, "shelfmark"), "zip", parent, os.path.basename(package))
    spark.sparkContext.addPyFile(archive)
    spark.sparkContext._shelfmark_shipped = True
