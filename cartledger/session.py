"""Spark session construction and the shared work folder."""

from __future__ import annotations

import functools
import math
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# handling, and Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Stream state (per-user totals, and per-message identities when copies are
# removed) never expires, so it lives in RocksDB on local disk, not on the heap. A batch
# checkpoints its changes alone; whole snapshots follow in the background.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# The session setting for the number of state partitions of new streams, and its
# default; on a cluster set it to the number of cores the stream may grow to.
STATE_PARTITIONS_SETTING = "spark.cartledger.statePartitions"
STATE_PARTITIONS = 8

# Rows that one file of a small stored table may hold.
ROWS_PER_FILE = 200_000


def build_session(app_name: str = "cartledger", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None,
                  shared_folder: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings.

    ``shared_folder`` becomes ``spark.checkpoint.dir``, which Spark accepts
    only while the session is created.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if shared_folder:
        settings["spark.checkpoint.dir"] = shared_folder
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@functools.cache
def _private_folder() -> str:
    """This process's own work folder, for local mode only."""
    return tempfile.mkdtemp(prefix="cartledger-")


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job tables.

    It is read from ``spark.checkpoint.dir``. On a cluster this setting must be
    present, because checkpoints and tables have to survive the loss of any
    executor. Only a local-mode session without the setting gets a private
    folder, the same one for the life of the process.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = _private_folder()
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of a job under the shared root."""
    return f"{shared_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, job: str, most_rows: int | None = None) -> DataFrame:
    """Write a DataFrame once as a Parquet table in the shared folder and read it back.

    This cuts the lineage: nondeterministic columns (row ids, partition ids)
    are fixed on disk, and a lost executor re-reads the table instead of
    recomputing them. Unlike ``checkpoint()`` the plan runs only once.

    ``most_rows`` is a bound on the number of rows, if one is known. A table with few rows is
    written by few tasks then, as starting a task and its file takes longer than writing them.
    """
    path = new_run_folder(df.sparkSession, job) + "/table"
    if most_rows is not None:
        cores = df.sparkSession.sparkContext.defaultParallelism
        df = df.coalesce(max(cores, math.ceil(most_rows / ROWS_PER_FILE)))
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")
