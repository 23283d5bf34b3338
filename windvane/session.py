"""Spark session configuration and shared storage for intermediate results."""

import math
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
ROWS_PER_TASK_SETTING = "spark.windvane.rowsPerTask"
# Sorting this many readings takes about 250 MB of memory.
DEFAULT_ROWS_PER_TASK = 2_000_000
_MIN_ROWS_PER_CORE = 100_000
# A task writing fewer date partitions than this keeps one file open for each and skips the sort.
MAX_OPEN_FILES = 40

REQUIRED_SETTINGS = {
    # JSON objects may contain duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The default, INT96, has no statistics, which prevents row group pruning on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Joins and partitioned writes rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Concurrent writers let existing rows be rewritten to their date partitions without a sort.
    "spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES),
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's required settings to a running session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Build a configured session. ``master`` defaults to the one passed to spark-submit."""
    defaults = {
        "spark.ui.enabled": "false",
        # Recording the Python call site of every column makes plans several times slower to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # One load compiles more classes than the default limit of 100, and later loads reuse them.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    builder = SparkSession.builder.appName("windvane").config(
        map=defaults | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of tasks needed to sort or group ``row_count`` rows in memory."""
    max_rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    cores = min(spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_CORE)
    return max(math.ceil(row_count / max_rows_per_task), cores, 1)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="windvane-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def generate_unique_name(prefix: str) -> str:
    """Generate a unique name for a directory or namespace."""
    return f"{prefix}_{uuid.uuid4().hex}"


def generate_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory for one job's output."""
    return f"{get_shared_folder(spark)}/{generate_unique_name(prefix)}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan so expensive parsing uses all cores. Large scans are unchanged.

    Spark sizes scan tasks by compressed bytes, and JSON compresses by a factor of about 25.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() * 2 <= cores else df


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently and return their results.

    Errors are raised only after all actions finish, so none is left running after the call.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
