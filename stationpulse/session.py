"""Session helpers: a local session for tests and benchmarks, and the shared
work folder taken from ``spark.checkpoint.dir``."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "stationpulse") -> SparkSession:
    """A local-mode session with the settings the jobs are tuned for.

    AQE stays on so shuffle partitions are coalesced at run time and skewed
    joins are split; the session time zone is UTC because every feed time is
    UTC (the jobs themselves compute UTC days and hours independently of it).
    """
    parts = shuffle_partitions or cores
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    Written tables, checkpoints and stream state go below it so that any
    executor can read them back after a loss. In local mode, when nothing is
    configured, a fresh folder is made and registered (the local disk is the
    whole cluster there); on a real cluster an unset value is an error.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        made = tempfile.mkdtemp(prefix="stationpulse-")
        spark.conf.set("spark.checkpoint.dir", made)
        spark.sparkContext.setCheckpointDir(made)
        return made
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), "jobs", job, uuid.uuid4().hex)


@contextmanager
def unsorted_partitions(spark: SparkSession, open_files: int = 64) -> Iterator[None]:
    """For writing tables partitioned by a few values: a task keeps so many files
    open, instead of sorting all its rows by partition first. It sorts only those
    of further partitions."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, str(open_files))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size in bytes of the files below ``path`` (from the file
    system's metadata, nothing is read)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def size_shuffles(spark: SparkSession, total_input_bytes: int,
                  target_partition_bytes: int = 128 << 20) -> int:
    """Sizes the first shuffle of a job to the input: AQE starts from about
    one partition per ``target_partition_bytes`` of input (at least 200, at
    most 100,000) and coalesces small ones at run time, so a 100 TB dedup
    shuffle is not squeezed into the default 200 partitions. Settings the
    user made are left alone. Returns the initial partition count in use."""
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    current = spark.conf.get(key, None)
    if current:
        return int(current)
    count = max(200, min(100_000, total_input_bytes // target_partition_bytes + 1))
    spark.conf.set(key, str(count))
    if spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", None) in (None, "64MB", "67108864b"):
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(target_partition_bytes))
    return count
