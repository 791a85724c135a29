"""Spark session setup, skew and task size thresholds, and concurrent execution of actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

HOT_KEY_ROWS = "spark.siteloom.hotKeyRows"
SLICE_ROWS = "spark.siteloom.sliceRows"
PARTITION_ROWS = "spark.siteloom.partitionRows"
MAX_TASK_ROWS = "spark.siteloom.taskRows"
MAX_LISTED_RANGES = "spark.siteloom.listedRanges"
MAX_SCAN_BYTES = "spark.siteloom.scannedBytes"

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs repeat plans; these two settings let them reuse generated code and Python workers.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Applied only if not already set by the cluster or spark-submit.
CLUSTER_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Without Hadoop's native library, every checksum file and every rename on a local disk spawns a subprocess.
LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.extraJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages "
        "-XX:MetaspaceSize=400m -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.HDFSBackedStateStoreProvider",
    **LOCAL_CHECKPOINT_SETTINGS,
}


def build_session(
    app_name: str = "siteloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by ``settings``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    for name, value in CLUSTER_DEFAULTS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session for development and tests."""
    parallelism_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session(
        settings={**LOCAL_SETTINGS, **parallelism_settings, **(settings or {})}
    )


@contextmanager
def changed_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_hot_key_rows(spark: SparkSession) -> int:
    """Return the row threshold for slicing a key's ordered sequence. Below it, sorting in one task is no slower."""
    return int(spark.conf.get(HOT_KEY_ROWS, "1000000"))


def get_slice_rows(spark: SparkSession) -> int:
    """Return the number of rows per slice of a hot key."""
    return int(spark.conf.get(SLICE_ROWS, "100000"))


def get_partition_rows(spark: SparkSession) -> int:
    """Return the target rows per task when sorting ordered sequences. Larger inputs use more tasks."""
    return int(spark.conf.get(PARTITION_ROWS, "250000"))


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum links per site, or moves per sibling list, that a single task holds in memory."""
    return int(spark.conf.get(MAX_TASK_ROWS, "1000000"))


def get_max_listed_ranges(spark: SparkSession) -> int:
    """Return the maximum number of ranges per site for which views are matched by linear search."""
    return int(spark.conf.get(MAX_LISTED_RANGES, "100"))


def get_max_scan_bytes(spark: SparkSession) -> int:
    """Return the size up to which a stream scans its own table for a batch's keys, as key lookups would be slower."""
    return int(spark.conf.get(MAX_SCAN_BYTES, str(256 * 2**20)))


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
