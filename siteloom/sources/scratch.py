"""Scratch storage in the cluster's shared checkpoint directory, where intermediate results survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from siteloom.session import changed_settings
from siteloom.sources.folders import make_folder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_application_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch scope", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the application's scratch directory, which is deleted on application exit."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit so that it does not accumulate in long-running jobs."""
    folder = new_scratch_path(spark, "scope")
    cleanup = make_folder(spark, folder, transient=True)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        cleanup()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back.

    This truncates lineage in iterative jobs and avoids recomputing expensive results shared by several branches.
    Unlike a cache, it survives executor loss, and it gives the planner accurate size statistics.
    """
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, "step"))


def materialize_and_count(
    rows: DataFrame, condition: Column | bool = True
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count those matching ``condition`` in the same pass."""
    return _store_and_count(materialize, rows, condition)


def materialize_partitioned(
    rows: DataFrame, partition_col: str, n_parts: int
) -> DataFrame:
    """Materialize ``rows`` partitioned by a column with ``n_parts`` distinct values, to enable partition pruning."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    # A task falls back to sorting once it reaches the open writer limit, so set it just above the partition count.
    with changed_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(n_parts + 1)}
    ):
        rows.write.partitionBy(partition_col).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class IterationCheckpoint:
    """A checkpoint for the state of an iterative computation. Storing a new state deletes the previous one."""

    def __init__(self) -> None:
        self._remove_last: Callable[[], None] = lambda: None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` and delete the previous checkpoint."""
        folder = new_scratch_path(rows.sparkSession, "state")
        cleanup = make_folder(rows.sparkSession, folder)
        materialized = _write_and_reload(rows, f"{folder}/rows")
        self._remove_last()
        self._remove_last = cleanup
        return materialized

    def store_counting(
        self, rows: DataFrame, condition: Column | bool = True
    ) -> tuple[DataFrame, int]:
        """Checkpoint ``rows`` with ``store`` and count those matching ``condition`` in the same pass."""
        return _store_and_count(self.store, rows, condition)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _store_and_count(
    store_fn: Callable, rows: DataFrame, condition: Column | bool
) -> tuple[DataFrame, int]:
    observation = Observation()
    materialized = store_fn(
        rows.observe(observation, F.count_if(F.lit(condition)).alias("n"))
    )
    return materialized, observation.get["n"]


def _get_application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        folder = f"{_get_scratch_root(spark)}/siteloom-{uuid.uuid4().hex}"
        make_folder(spark, folder, transient=True)
        _application_folders[app_id] = folder
    return _application_folders[app_id]


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()
