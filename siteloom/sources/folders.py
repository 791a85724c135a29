"""Directory operations on the cluster's configured file system."""

import re
from collections.abc import Callable

from pyarrow import fs
from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path`` via the JVM, as PySpark has no API for them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_arrow_path(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str]:
    """Resolve ``path`` to a PyArrow file system and a path within it, for use in Python tasks."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.FileSystem.from_uri(
        re.sub(
            "^s3a:",
            "s3:",
            file_system.makeQualified(hadoop_path).toUri().toASCIIString(),
        )
    )


def resolve_local_path(spark: SparkSession, path: str) -> str | None:
    """Resolve ``path`` to an OS path, or return None if it is not on a local or mounted disk."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, glob_path = resolve_hadoop_path(spark, f"{folder}/*")
    return sorted(
        status.getPath().getName() for status in file_system.globStatus(glob_path) or []
    )


def make_folder(
    spark: SparkSession, path: str, transient: bool = False
) -> Callable[[], None]:
    """Create a directory and return a callback that deletes it. If ``transient``, also delete it on application exit.

    Raises ``FileExistsError`` if the path exists, so that cleanup can never delete pre-existing data.
    """
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    if transient:
        file_system.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        file_system.cancelDeleteOnExit(hadoop_path)
        file_system.delete(hadoop_path, True)

    return cleanup
