"""Whole-file reader for pages stored as ``<root>/<site_id>/<file_id>.html``.

Spark's file sources list the entire directory tree before any task starts and silently skip empty files. This reader
lists the tree breadth-first in tasks instead. Paths are repartitioned before being listed or read, so the work stays
balanced even when file counts are skewed across sites.
"""

import os
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteloom.sources.folders import resolve_arrow_path
from siteloom.sources.scratch import materialize_and_count

PAGE_FILE_SCHEMA = "file_path string, bytes binary"

_FILES_PER_BATCH = 64
_PATHS_PER_BATCH = 10_000


def read_page_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read one row per file: (file_path, site_id, file_id, content). Non-numeric names produce null IDs.

    ``file_path`` is relative to ``root``. Following Spark's convention, names starting with '.' or '_' are ignored.
    """
    file_system, root_path = resolve_arrow_path(spark, root)

    def repartition_paths(paths: DataFrame) -> DataFrame:
        # Set the partition count explicitly: the small size of path rows understates the I/O they trigger.
        return paths.repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), "file_path"
        )

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for folder in _iter_file_paths(batches)
            for entry in _list_directory(file_system, folder)
        )
        for entry_batch in batched(entries, _PATHS_PER_BATCH):
            yield pa.record_batch([*zip(*entry_batch)], ["file_path", "is_file"])

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for paths in batched(_iter_file_paths(batches), _FILES_PER_BATCH):
            contents = pa.array(
                [_read_file_bytes(file_system, path) for path in paths], pa.binary()
            )
            yield pa.record_batch({"file_path": pa.array(paths), "bytes": contents})

    frontier = all_entries = spark.range(0, 1, 1, 1).select(
        F.lit(root_path).alias("file_path"), F.lit(False).alias("is_file")
    )
    n_folders, is_folder = 1, ~F.col("is_file")
    while n_folders:
        children = repartition_paths(frontier.where(is_folder)).mapInArrow(
            list_entries, "file_path string, is_file boolean"
        )
        frontier, n_folders = materialize_and_count(
            children.where(~F.col("file_path").rlike(r"/[._][^/]*\z")), is_folder
        )
        all_entries = all_entries.union(frontier)
    files = repartition_paths(all_entries.where(~is_folder)).mapInArrow(
        read_files, PAGE_FILE_SCHEMA
    )
    return files.withColumn(
        "file_path", F.substr("file_path", F.lit(len(root_path) + 2))
    ).select(
        "file_path",
        F.regexp_extract("file_path", "^([^/]*)/", 1)
        .try_cast("bigint")
        .alias("site_id"),
        F.regexp_extract("file_path", r"/([^/.]*+)[^/]*\z", 1)
        .try_cast("bigint")
        .alias("file_id"),
        F.make_valid_utf8(F.col("bytes").cast("string")).alias("content"),
    )


def _iter_file_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    return (path for batch in batches for path in batch["file_path"].to_pylist())


def _list_directory(
    file_system: fs.FileSystem, folder: str
) -> Iterator[tuple[str, bool]]:
    """Yield (path, is_file) for each direct child of ``folder``. Arrow cannot list remote directories lazily."""
    if isinstance(file_system, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from ((entry.path, not entry.is_dir()) for entry in entries)
    else:
        yield from (
            (entry.path, entry.is_file)
            for entry in file_system.get_file_info(fs.FileSelector(folder))
        )


def _read_file_bytes(file_system: fs.FileSystem, path: str) -> bytes:
    with file_system.open_input_file(path) as source:
        return source.read()
