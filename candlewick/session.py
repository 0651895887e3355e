"""Session helpers: a configured session, a UTC clock, and job folders in shared storage."""

from __future__ import annotations

import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

_scopes = threading.local()


def build_session(master: str | None = None, app_name: str = "candlewick",
                  shuffle_partitions: int | None = None, rocksdb_state: bool = True) -> SparkSession:
    """Return a session configured for the jobs in this package.

    AQE re-plans joins (broadcasting a side only when its measured size is under
    the threshold), coalesces small shuffle partitions and splits skewed ones at
    run time; the session clock is UTC so bar bounds and dates are epoch-aligned
    in UTC. Streaming state lives in RocksDB, off the JVM heap, so many symbols
    and open windows do not pressure executor memory; a checkpoint keeps the
    provider it was started with.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if rocksdb_state:
        builder = builder.config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC; bar text, dates and labels are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the running context first, then from ``spark.checkpoint.dir``.
    Jobs never fall back to a machine-local folder: without a shared folder
    they refuse to run.
    """
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to storage that every executor can reach")
    return base.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    path = f"{shared_dir(spark)}/candlewick/{job}-{uuid.uuid4().hex}"
    for scope in getattr(_scopes, "stack", []):
        scope.append(path)
    return path


@contextmanager
def scratch_folders(spark: SparkSession):
    """Remove, on exit, the job folders created inside the block by this thread.

    Jobs write intermediate tables (scans, ranked counts, captures) to fresh
    folders under the shared folder; results read from them must be written or
    collected inside the block. Only folders made in the block are removed,
    never a path that came from an argument or a setting.
    """
    made: list[str] = []
    stack = getattr(_scopes, "stack", None)
    if stack is None:
        stack = _scopes.stack = []
    stack.append(made)
    try:
        yield made
    finally:
        stack.remove(made)
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for path in made:
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of what lies in a folder of any storage that Spark reaches; none if it is missing."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    storage = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in storage.listStatus(folder)] if storage.exists(folder) else []
