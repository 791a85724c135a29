"""Writing a file of its own format from inside a task."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem


@contextmanager
def whole_file(file_system: FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """A stream whose bytes appear at ``path`` only once all are written.

    A task that is lost leaves a hidden file that no reader lists, and a task that is repeated replaces its own file.
    """
    unfinished = posixpath.join(
        posixpath.dirname(path), f".{uuid.uuid4().hex}.unfinished"
    )
    with file_system.open_output_stream(
        unfinished, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    file_system.move(unfinished, path)
