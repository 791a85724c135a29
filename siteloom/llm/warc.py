"""Read and write WARC archives (ISO 28500) as DataFrames of record chunks.

Each record is split into one row per ``chunk_bytes`` of payload, or a single row if the payload is empty, so neither
the reader nor the writer has to buffer a whole record. Chunks have the following columns:

- ``record_id``, ``chunk_no`` (zero-based) and ``is_last``;
- ``headers``, the record's WARC fields, and ``http_head``, the HTTP status and header lines before the payload;
- ``data``, this chunk's slice of the payload;
- ``payload_bytes`` and ``payload_digest`` (reader only), the cumulative payload size and SHA-256 through this chunk.
"""

import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siteloom.functions.collections import evaluate_once
from siteloom.functions.text import join_text, empty_to_null, null_to_empty
from siteloom.llm.files import whole_file
from siteloom.llm.frames import sanitize_utf8
from siteloom.operators.groups import python_values
from siteloom.operators.joins import skew_join
from siteloom.sources.folders import (
    resolve_arrow_path,
    list_folder,
    resolve_hadoop_path,
)
from siteloom.sources.scratch import materialize

CHUNK_BYTES = 2**20
CHUNK_SCHEMA = """
    record_id string, chunk_no int, is_last boolean, headers map<string, string>, http_head binary, data binary,
    payload_bytes bigint, payload_digest string"""

_PAGE_URN = "urn:siteloom:page:"
_RECORD_TERMINATOR = b"\r\n\r\n"
_MAX_HEAD_BYTES = 2**24
_BATCH_BYTES = 2**22
# Standard WARC field names. They are case-insensitive, so the reader normalizes them to this casing.
_FIELD_NAMES = {
    name.lower(): name
    for name in """WARC-Record-ID Content-Length WARC-Date WARC-Type Content-Type WARC-Concurrent-To WARC-Block-Digest
    WARC-Payload-Digest WARC-IP-Address WARC-Refers-To WARC-Target-URI WARC-Truncated WARC-Profile""".split()
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def pages_to_chunks(
    pages: DataFrame,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert each row of ``pages`` (page_id, url, html) to a chunked WARC record with the UTF-8 HTML as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID becomes a response, and
    the others become revisits that reference it and store no payload. Null HTML produces an empty payload. Missing
    URLs become 'about:blank', and control characters in URLs become spaces. Duplicate rows produce duplicate records
    with the same record ID. Pages with a null ID are never referenced. Other columns are ignored, and empty input
    produces empty output.
    """
    payload = null_to_empty(F.col("html")).cast("binary")
    metadata_cols = [
        F.length(payload).cast("bigint").alias("size"),
        F.sha2(payload, 256).alias("digest"),
    ]
    records = pages.select("page_id", "url", payload.alias("payload"), *metadata_cols)
    by_digest = records.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
    originals = by_digest.agg(
        F.when(F.count("*") > 1, F.min("page_id")).alias("original")
    ).dropna()
    records = skew_join(records, materialize(originals), ["digest"], "left")

    is_revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(
        F.col("page_id")
    )
    stored_bytes = F.when(is_revisit, 0).otherwise(F.col("size"))
    http_head = join_text(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ",
        F.col("size"),
        "\r\n\r\n",
    )
    target_uri = empty_to_null(
        F.trim(F.regexp_replace(sanitize_utf8(F.col("url")), r"\p{Cntrl}", " "))
    )
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _format_record_id(F.col("page_id")),
        "WARC-Date": F.lit(
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": F.coalesce(target_uri, F.lit("about:blank")),
        "WARC-Payload-Digest": join_text("sha256:", F.col("digest")),
        "WARC-Refers-To": F.when(is_revisit, _format_record_id(F.col("original"))),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (F.length(http_head) + stored_bytes).cast("string"),
    }
    last_chunk_no = F.floor(F.greatest(stored_bytes - 1, F.lit(0)) / chunk_bytes).cast(
        "int"
    )

    def split_payload(data: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), last_chunk_no),
            lambda i: F.substring(data, i * chunk_bytes + 1, chunk_bytes),
        )

    chunks = F.posexplode(
        evaluate_once(
            F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")), split_payload
        )
    )
    return records.select("*", chunks.alias("chunk_no", "data")).select(
        headers["WARC-Record-ID"].alias("record_id"),
        "chunk_no",
        (F.col("chunk_no") == last_chunk_no).alias("is_last"),
        F.create_map(
            *chain(*[(F.lit(name), value) for name, value in headers.items()])
        ).alias("headers"),
        http_head.cast("binary").alias("http_head"),
        "data",
    )


def write_archives(
    chunks: DataFrame, folder: str, compression_level: int = 1
) -> DataFrame:
    """Write each partition of ``chunks`` to a ``.warc.gz`` file and return each file's ``name`` and ``n_records``.

    ``folder`` must be new or empty. A record's chunks must be contiguous and ordered, as ``pages_to_chunks`` and
    ``read_archives`` return them. After a shuffle, partition by ``record_id`` and sort by ``record_id`` and
    ``chunk_no``. Each record is written as one gzip member, and null header fields are omitted. The job fails if a
    record's chunks do not add up to its Content-Length.
    """
    spark = chunks.sparkSession
    if list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    file_system, path = resolve_arrow_path(spark, folder)
    file_system.create_dir(path)
    lines = F.transform(
        F.map_entries("headers"),
        lambda field: join_text(field["key"], ": ", field["value"], "\r\n"),
    )
    warc_head = (
        join_text("WARC/1.1\r\n", F.array_join(lines, ""), "\r\n")
        .cast("binary")
        .alias("head")
    )
    block_bytes = F.col("headers")["Content-Length"].cast("bigint").alias("block_bytes")
    serialized = chunks.select(
        "record_id", "chunk_no", "is_last", warc_head, block_bytes, "http_head", "data"
    )
    write_partition = partial(
        _write_partition, file_system=file_system, folder=path, level=compression_level
    )
    return materialize(
        serialized.mapInArrow(write_partition, "name string, n_records bigint")
    )


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under ``folder`` as record chunks. Each file is streamed by one task.

    To prevent silent data loss, a malformed or truncated archive fails the job with an error naming the file.
    """
    file_system, path = resolve_arrow_path(spark, folder)
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, folder)
    prefix = hadoop_fs.makeQualified(hadoop_path).toString()
    schema = StructType.fromDDL(CHUNK_SCHEMA)
    row_type = pa.struct(to_arrow_schema(schema))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            try:
                with io.BufferedReader(
                    file_system.open_input_stream(path + uri.removeprefix(prefix)),
                    2**16,
                ) as file:
                    yield from _to_arrow_batches(
                        _read_chunks(file, chunk_bytes), row_type
                    )
            except (OSError, ValueError) as error:
                raise ValueError(f"Cannot read the archive {uri}: {error}") from error

    files = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return files.select("path").mapInArrow(read_partition, schema)


def list_archived_pages(chunks: DataFrame) -> DataFrame:
    """Return (page_id, payload_bytes, payload_digest, record_type, refers_to, url) for each response or revisit read.

    Size and digest describe the full payload. They are computed for responses and taken from the headers for revisits.
    ``page_id`` and ``refers_to`` are null for record IDs that were not generated by ``pages_to_chunks``.
    """
    headers = F.col("headers")
    is_revisit = headers["WARC-Type"] == "revisit"
    declared_bytes = F.regexp_extract(
        F.col("http_head").cast("string"), r"(?im)^content-length: *(\d+)", 1
    )
    declared_digest = empty_to_null(
        F.regexp_extract(headers["WARC-Payload-Digest"], "^sha256:([0-9a-f]{64})$", 1)
    )
    return chunks.where(
        F.col("is_last") & headers["WARC-Type"].isin("response", "revisit")
    ).select(
        _parse_page_id(F.col("record_id")).alias("page_id"),
        F.when(is_revisit, declared_bytes.try_cast("bigint"))
        .otherwise(F.col("payload_bytes"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(F.col("payload_digest"))
        .alias("payload_digest"),
        headers["WARC-Type"].alias("record_type"),
        _parse_page_id(headers["WARC-Refers-To"]).alias("refers_to"),
        headers["WARC-Target-URI"].alias("url"),
    )


def restore_pages(chunks: DataFrame) -> DataFrame:
    """Reconstruct pages (page_id, url, html) from the responses and revisits in ``chunks``, which is scanned twice.

    Revisits are joined to responses on the payload digest, or on the referenced record ID if they have no digest.
    Unmatched revisits get a null ``html``. Each distinct payload is reassembled once, however many records share it.
    Invalid UTF-8 is replaced with U+FFFD. Duplicate records are kept, and empty input produces empty output.
    """
    headers = F.col("headers")
    is_response = headers["WARC-Type"] == "response"
    source_record_id = F.when(is_response, F.col("record_id")).otherwise(
        headers["WARC-Refers-To"]
    )
    join_key = F.coalesce(headers["WARC-Payload-Digest"], source_record_id).alias(
        "payload_key"
    )
    parts = F.sort_array(F.collect_set(F.struct("chunk_no", "data")))["data"]
    html = F.make_valid_utf8(F.array_join(parts.cast("array<string>"), "")).alias(
        "html"
    )
    payloads = chunks.where(is_response).groupBy(join_key).agg(html)
    records = chunks.where(
        F.col("is_last") & headers["WARC-Type"].isin("response", "revisit")
    )
    pages = records.select(
        _parse_page_id(F.col("record_id")).alias("page_id"),
        headers["WARC-Target-URI"].alias("url"),
        join_key,
    )
    return skew_join(pages, payloads, ["payload_key"], "left").drop("payload_key")


def _format_record_id(page_id: Column) -> Column:
    return join_text(
        f"<{_PAGE_URN}", F.coalesce(page_id.cast("string"), F.lit("none")), ">"
    )


def _parse_page_id(record_id: Column) -> Column:
    return F.regexp_extract(record_id, f"^<{_PAGE_URN}(.*)>$", 1).try_cast("bigint")


def _write_partition(
    batches: Iterator[pa.RecordBatch], file_system: FileSystem, folder: str, level: int
) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk for batch in batches for chunk in zip(*map(python_values, batch.columns))
    )
    if (first_chunk := next(chunks, None)) is not None:
        name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
        with whole_file(file_system, f"{folder}/{name}") as file:
            n_records = _write_chunks(chain([first_chunk], chunks), file, level)
        yield pa.record_batch({"name": [name], "n_records": [n_records]})


def _write_chunks(chunks: Iterable[tuple], file: pa.NativeFile, level: int) -> int:
    n_records, expected_chunk = 0, None
    for record_id, chunk_no, is_last, warc_head, block_bytes, http_head, data in chunks:
        if (record_id, chunk_no) != (expected_chunk or (record_id, 0)):
            raise ValueError(f"Chunk {chunk_no} of {record_id} is out of order")
        if not chunk_no:
            compressor = zlib.compressobj(level, wbits=16 + zlib.MAX_WBITS)
            remaining = block_bytes - len(http_head)
            file.write(compressor.compress(warc_head + http_head))
        file.write(compressor.compress(data))
        remaining -= len(data)
        expected_chunk = None if is_last else (record_id, chunk_no + 1)
        if is_last:
            if remaining:
                raise ValueError(
                    f"The chunks of {record_id} do not add up to its Content-Length"
                )
            file.write(compressor.compress(_RECORD_TERMINATOR) + compressor.flush())
            n_records += 1
    if expected_chunk:
        raise ValueError(f"The last chunks of {expected_chunk[0]} are missing")
    return n_records


def _read_chunks(file: io.BufferedReader, chunk_bytes: int) -> Iterator[tuple]:
    while version_line := file.readline(100):
        if not version_line.strip():
            continue
        headers = (
            _fields(_read_head(file, _MAX_HEAD_BYTES))
            if version_line.startswith(b"WARC/")
            else {}
        )
        if not headers.get("Content-Length", "").isdecimal():
            raise ValueError(f"no record with a length begins at {version_line!r}")
        record_id = headers.get("WARC-Record-ID")
        block_bytes = int(headers["Content-Length"])
        is_http = headers.get("Content-Type", "").lower().startswith("application/http")
        http_head = (
            _read_head(file, min(block_bytes, _MAX_HEAD_BYTES)) if is_http else b""
        )
        payload_bytes = block_bytes - len(http_head)
        hasher = hashlib.sha256()
        for chunk_no, start in enumerate(range(0, max(payload_bytes, 1), chunk_bytes)):
            end = min(payload_bytes, start + chunk_bytes)
            if len(data := file.read(end - start)) < end - start:
                raise ValueError("the last record is cut off")
            hasher.update(data)
            yield record_id, chunk_no, end == payload_bytes, headers, http_head, data, end, hasher.hexdigest()


def _read_head(file: io.BufferedReader, max_bytes: int) -> bytes:
    """Read header lines up to and including the next blank line, stopping at ``max_bytes``."""
    head = bytearray()
    while line := file.readline(max_bytes - len(head)):
        head += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(head)


def _fields(head: bytes) -> dict[str, str]:
    """Parse header fields into a dict, unfolding continuation lines and joining repeated fields with commas."""
    fields = {}
    unfolded = (
        head.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    for name, colon, value in (line.partition(":") for line in unfolded.split("\n")):
        if colon:
            name = _FIELD_NAMES.get(name.lower(), name)
            fields[name] = (
                f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
            )
    return fields


def _to_arrow_batches(
    chunks: Iterator[tuple], row_type: pa.StructType
) -> Iterator[pa.RecordBatch]:
    """Group chunks into Arrow batches of about ``_BATCH_BYTES``, assuming 1 KiB of overhead per chunk."""
    data_index = row_type.get_field_index("data")
    buffer, n_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_bytes += len(chunk[data_index]) + 1024
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
