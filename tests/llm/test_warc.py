import gzip
import hashlib
import io
import tracemalloc
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from siteloom.llm import jobs, sql, warc
from tests.llm.corpus import SCHEMAS, assert_equals_sql, with_conflicting_columns
from tests.support.tables import assert_same_rows, grouped


def test_sample_round_trip_matches_reference_sql(spark, sample):
    assert_equals_sql(
        jobs.page_archive(spark, sample.folder), sql.PAGE_ARCHIVE, sample.folder
    )


def test_revisit_records_require_at_least_100_payload_bytes(spark, corpus):
    # Synthetic payload that mimics a WARC record boundary.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0"
    payloads = [None, "", "x" * 99, "é" * 50, fake_boundary, "🌿" * 700_000]
    pages = [
        (5 - n, f"http://a.example/{n}" if n else None, html)
        for n, html in enumerate(payloads * 3)
    ]
    folder = corpus(pages=pages)
    records_df = jobs.page_archive(spark, folder)
    assert_equals_sql(records_df, sql.PAGE_ARCHIVE, folder)
    assert records_df.where("record_type = 'revisit'").count() == 4


def test_empty_input_returns_no_rows(spark, corpus, tmp_path):
    assert jobs.page_archive(spark, corpus(), str(tmp_path)).collect() == []
    assert jobs.pages_from_archives(spark, str(tmp_path / "archives")).collect() == []


def test_restores_full_pages_from_chunks_and_revisits(spark, tmp_path):
    payloads = ["", "short", "aé🌿" * 40, "x" * 100]
    pages = [(n, f"http://a.example/{n}", html) for n, html in enumerate(payloads * 3)]
    pages += [pages[2], (None, "u", "one"), (None, "u", "another")]
    warc.write_archives(
        warc.pages_to_chunks(spark.createDataFrame(pages, SCHEMAS["pages"])),
        str(tmp_path),
    )
    chunks_df = warc.read_archives(spark, str(tmp_path), chunk_bytes=5)
    assert_same_rows(warc.restore_pages(chunks_df), pages)
    revisits_df = chunks_df.where(F.col("headers")["WARC-Type"] == "revisit")
    assert_same_rows(
        warc.restore_pages(revisits_df),
        [(n, pages[n][1], None) for n in (6, 7, 10, 11)],
    )


def test_handles_null_ids_duplicate_rows_and_line_breaks_in_urls(spark, corpus):
    html = "<p>" * 50
    pages = [
        (None, " ", html),
        (2, "a\r\nWARC-Type: b", html),
        (1, "c", html),
        (1, "c", html),
    ]
    records_df = jobs.page_archive(spark, corpus(pages=pages)).select(
        "page_id", "record_type", "refers_to", "url"
    )
    expected_revisits = [
        (None, "revisit", 1, "about:blank"),
        (2, "revisit", 1, "a  WARC-Type: b"),
    ]
    assert_same_rows(
        records_df, [*expected_revisits, *[(1, "response", None, "c")] * 2]
    )


def test_writes_each_record_as_one_gzip_member_in_warc_format(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(7, "http://a.example/", "héllo"), (8, "http://b.example/", "")],
        SCHEMAS["pages"],
    )
    chunks_df = warc.pages_to_chunks(
        pages_df, datetime(2025, 3, 1, tzinfo=UTC), chunk_bytes=2
    )
    single_partition_df = chunks_df.coalesce(1).sortWithinPartitions(
        "record_id", "chunk_no"
    )
    (file,) = warc.write_archives(single_partition_df, str(tmp_path)).collect()
    block = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 6\r\n\r\nhéllo"
    assert file.n_records == 2
    assert zlib.decompressobj(wbits=31).decompress(
        (tmp_path / file.name).read_bytes()
    ).decode() == (
        "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:siteloom:page:7>\r\n"
        "WARC-Date: 2025-03-01T00:00:00Z\r\nWARC-Target-URI: http://a.example/\r\n"
        f"WARC-Payload-Digest: sha256:{hashlib.sha256('héllo'.encode()).hexdigest()}\r\n"
        f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block) + 1}\r\n\r\n{block}\r\n\r\n"
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(chunks_df, str(tmp_path))


def test_chunks_have_running_digests_after_two_round_trips(spark, tmp_path):
    payloads = {n: "aé🌿" * n for n in range(12)}
    pages_df = spark.createDataFrame(
        [(n, "u", html) for n, html in payloads.items()], SCHEMAS["pages"]
    )
    first_dir = str(tmp_path / "first é")
    second_dir = str(tmp_path / "second")
    warc.write_archives(
        warc.pages_to_chunks(with_conflicting_columns(pages_df, "data"), chunk_bytes=5),
        first_dir,
    )
    warc.write_archives(warc.read_archives(spark, first_dir, chunk_bytes=3), second_dir)
    chunks_by_record = grouped(
        warc.read_archives(spark, second_dir, chunk_bytes=14).collect(),
        "record_id",
        "chunk_no",
    )
    for n, html in payloads.items():
        chunks, payload = chunks_by_record[f"<urn:siteloom:page:{n}>"], html.encode()
        assert b"".join(chunk.data for chunk in chunks) == payload and len(
            chunks
        ) == max(1, (n + 1) // 2)
        assert [chunk.is_last for chunk in chunks] == [False] * (len(chunks) - 1) + [
            True
        ]
        assert all(
            chunk.payload_digest
            == hashlib.sha256(payload[: chunk.payload_bytes]).hexdigest()
            for chunk in chunks
        )


def test_reads_third_party_archives_and_skips_incomplete_files(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: a\r\n b\r\nX-Note: c\r\ncontent-length: 3\r\n\r\nabc\r\n\r\n"
    (tmp_path / "sub").mkdir()
    (tmp_path / "sub" / "plain.warc").write_bytes(record)
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(record * 2))
    (tmp_path / ".lost.unfinished").write_bytes(record[:20])
    headers = {"WARC-Type": "warcinfo", "X-Note": "a b, c", "Content-Length": "3"}
    assert (
        warc.read_archives(spark, str(tmp_path)).select("headers", "data").collect()
        == [(headers, b"abc")] * 3
    )


@pytest.mark.parametrize(
    "content", [b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc", b"not an archive"]
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, content):
    # The archive is intentionally corrupt.
    (tmp_path / "bad.warc").write_bytes(content)
    with pytest.raises(Exception, match="Cannot read the archive .*bad.warc"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_missing_chunk_fails_write_without_leaving_archive(spark, tmp_path):
    chunks_df = warc.pages_to_chunks(
        spark.createDataFrame([(1, "u", "abcdef")], SCHEMAS["pages"]), chunk_bytes=2
    )
    with pytest.raises(Exception, match="out of order"):
        warc.write_archives(chunks_df.where(F.col("chunk_no") != 1), str(tmp_path))
    assert not list(tmp_path.glob("*.gz"))


def test_reader_streams_large_record_with_bounded_memory():
    size = 50 * 2**20
    file = io.BufferedReader(
        io.BytesIO(b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % size + bytes(size))
    )
    tracemalloc.start()
    n_chunks = sum(1 for _ in warc._read_chunks(file, 2**20))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_chunks == 50 and peak < 5 * 2**20
