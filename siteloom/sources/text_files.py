"""Write one text file per id for a high-cardinality key.

On a mounted filesystem, Hadoop without its native library spawns a process for every directory, file and checksum file,
then commits them all from a single thread. That overhead dominates for small files, so on mounted filesystems the tasks
write the files directly. All other storage uses Spark's text writer.
"""

import os
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame

from siteloom.sources.folders import resolve_local_path

_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def overwrite_text_files(lines: DataFrame, folder: str, key: str) -> None:
    """Write each id's ``text`` rows to a single file in ``<folder>/<key>=<id>``, overwriting any previous output.

    ``key`` must name an integer column. The rows for each id must be contiguous and ordered within one partition. Each
    file is committed atomically, and ``_SUCCESS`` is written only after all files are complete.
    """
    local_path = resolve_local_path(lines.sparkSession, folder)
    spark_writer_df = lines if local_path is None else lines.limit(0)
    writer = spark_writer_df.write.options(
        partitionOverwriteMode="static", maxRecordsPerFile=0
    )
    writer.option(_SUCCESS_MARKER_CONF, local_path is None).mode(
        "overwrite"
    ).partitionBy(key).text(folder)
    if local_path is not None:
        file_counts = lines.select(key, "text").mapInArrow(
            partial(_write_partition_files, local_path, key), "n_files bigint"
        )
        file_counts.write.format("noop").mode("append").save()
        Path(local_path, "_SUCCESS").touch()


def _write_partition_files(
    folder: str, key: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream a partition to files. A failed task leaves a hidden temp file; its retry overwrites completed files."""
    n_files, attempt_id = 0, uuid.uuid4().hex
    for key_value, rows in groupby(
        (row for batch in batches for row in _iter_keyed_lines(batch, key)),
        itemgetter(0),
    ):
        partition_dir = f"{folder}/{key}={key_value}"
        temp_path = f"{partition_dir}/.{attempt_id}.unfinished"
        os.makedirs(partition_dir, exist_ok=True)
        with open(temp_path, "wb") as file:
            file.writelines(text + b"\n" for _, text in rows)
        os.replace(temp_path, f"{partition_dir}/part-00000.txt")
        n_files += 1
    yield pa.record_batch({"n_files": [n_files]})


def _iter_keyed_lines(batch: pa.RecordBatch, key: str) -> Iterator[tuple[str, bytes]]:
    """Iterate over (id, text) pairs, encoding nulls the same way as Spark's text writer."""
    key_values = batch[key].cast(pa.string()).fill_null("__HIVE_DEFAULT_PARTITION__")
    texts = batch["text"].cast(pa.large_binary()).fill_null(b"")
    return zip(
        key_values.to_numpy(zero_copy_only=False), texts.to_numpy(zero_copy_only=False)
    )
