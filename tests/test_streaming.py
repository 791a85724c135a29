"""Test streaming jobs against brute-force references, with bursts split across batches and failures before commit."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import timedelta
from itertools import batched

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from siteloom.cli import STREAM_JOBS, main
from siteloom.session import CLUSTER_DEFAULTS, MAX_SCAN_BYTES, changed_settings
from siteloom.sources import keyed_table
from siteloom.streaming.feeds import create_end_of_feed_marker
from siteloom.streaming.jobs import StreamInput
from siteloom.streaming.lookups import looking_up
from siteloom.streaming.output import StreamOutput
from tests.expected import streams
from tests.support.spark import count_rows_read, run_for_selected_tests
from tests.support.tables import (
    START_TIME,
    assert_same_rows,
    make_event,
    ms,
    write_file,
)

LOG_TABLES = ("ui_events", "page_views", "form_fields", "file_changes")
TEN_MINUTES_MS = 600_000
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
FILE_SINK_JOBS = ["stream_form_cleanup"]


@dataclass(frozen=True)
class FailBeforeCommitOutput(StreamOutput):
    """Stream output that fails after a micro-batch is fully written but before it is committed."""

    stop_at: int = 0

    def in_steps(self, stream, step, finish=None):
        def process_batch_then_fail(batch_df, batch_id):
            step(batch_df, batch_id)
            if batch_id >= self.stop_at:
                raise InterruptedError("stopped on purpose")

        return super().in_steps(stream, process_batch_then_fail, finish)


@pytest.fixture(scope="module", autouse=True)
def small_state(spark):
    """Use the cluster state store settings with few partitions, frequent compaction and lookups instead of scans."""
    settings = {
        name: value for name, value in CLUSTER_DEFAULTS.items() if "stateStore" in name
    } | {MAX_SCAN_BYTES: "0"}
    with pytest.MonkeyPatch.context() as patch, changed_settings(
        spark, {**settings, SHUFFLE_PARTITIONS: "2"}
    ):
        patch.setattr(keyed_table, "UPSERTS_PER_MERGE", 2)
        yield


@pytest.fixture(scope="module")
def timely(odd, tmp_path_factory):
    return streams.write_on_time_tables(odd, tmp_path_factory.mktemp("timely"))


def write_feed_file(feed_dir, table, rows):
    file_index = len(list(feed_dir.glob(f"{table}/*")))
    path = feed_dir / table / f"{file_index}.parquet"
    write_file(path, table, list(rows))
    os.utime(path, (file_index + 1, file_index + 1))


def make_end_of_feed_row(spark, table):
    return create_end_of_feed_marker(spark, table).first().asDict()


def replay_feed(spark, tables, feed_dir, n_files):
    for table in LOG_TABLES:
        rows = (
            pq.read_table(f"{tables.folder}/{table}.parquet")
            .sort_by("received_at")
            .to_pylist()
        )
        for batch in batched(
            [*rows, make_end_of_feed_row(spark, table)], len(rows) // n_files + 1
        ):
            write_feed_file(feed_dir, table, batch)
    return StreamInput(spark, tables.folder, str(feed_dir), files_per_batch=1)


@pytest.fixture(scope="module")
def resumed(request, spark, odd, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("resumed")
    source = replay_feed(spark, odd, base_dir / "feed", n_files=7)

    def fail_and_resume(job_name):
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            STREAM_JOBS[job_name](
                source,
                FailBeforeCommitOutput(spark, str(base_dir / job_name), stop_at=3),
            )
        return STREAM_JOBS[job_name](
            source, StreamOutput(spark, str(base_dir / job_name))
        ).collect()

    return run_for_selected_tests(request, fail_and_resume)


@pytest.mark.parametrize(
    "name", [name for name in STREAM_JOBS if name not in FILE_SINK_JOBS]
)
def test_failed_job_resumes_without_data_loss_or_duplicates(resumed, timely, name):
    expected = getattr(streams, name)(timely)
    assert expected
    assert_same_rows(resumed[name].result(), expected)


@pytest.mark.parametrize("name", FILE_SINK_JOBS)
def test_file_sink_resumes_from_written_but_uncommitted_batch(
    spark, odd, timely, tmp_path, name
):
    source = replay_feed(spark, odd, tmp_path / "feed", n_files=7)
    output = StreamOutput(spark, str(tmp_path / "out"))
    hidden_paths = {
        path: path.rename(path.with_name(f".{path.name}"))
        for path in [*tmp_path.glob("feed/*/[4-9].*")]
    }
    with changed_settings(
        spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    ):
        n_initial_rows = STREAM_JOBS[name](source, output).count()
    (commit_file,) = tmp_path.glob("out/checkpoints/*/commits/3")
    commit_file.unlink()
    for path, hidden_path in hidden_paths.items():
        hidden_path.rename(path)
    expected = getattr(streams, name)(timely)
    assert 0 < n_initial_rows < len(expected)
    assert_same_rows(STREAM_JOBS[name](source, output), expected)


@pytest.mark.usefixtures("tiny_tasks")
def test_hot_view_is_split_within_each_batch(spark, odd, timely, tmp_path):
    source = replay_feed(spark, odd, tmp_path / "feed", n_files=2)
    sessions_df = STREAM_JOBS["stream_gallery_sessions"](
        source, StreamOutput(spark, str(tmp_path / "out"))
    )
    assert_same_rows(sessions_df, streams.stream_gallery_sessions(timely))


def run_with_watermark_cutoff(spark, tmp_path, job_name, events, cut_ms):
    """Run a job and yield its rows for view 1, first with the watermark at ``cut_ms``, then at the end of the feed."""
    source = StreamInput(spark, str(tmp_path), str(tmp_path / "feed"))
    watermark_event = make_event(
        99, cut_ms + TEN_MINUTES_MS + 1000, "click", "modal", view_id=2
    )
    for batch in (
        [*events, watermark_event],
        [make_end_of_feed_row(spark, "ui_events")],
    ):
        write_feed_file(tmp_path / "feed", "ui_events", batch)
        yield STREAM_JOBS[job_name](
            source, StreamOutput(spark, str(tmp_path / "out"))
        ).where("view_id = 1").collect()


def test_click_lock_persists_across_batches(spark, tmp_path):
    clicks = [
        make_event(i, offset_ms, "click", "body")
        for i, offset_ms in enumerate([0, 599, 600])
    ]
    partial_rows, final_rows = run_with_watermark_cutoff(
        spark, tmp_path, "stream_click_throttle", clicks, cut_ms=300
    )
    assert [
        [row.event_id for row in sorted(rows)] for rows in (partial_rows, final_rows)
    ] == [[0], [0, 2]]


def make_viewer_events():
    return [
        make_event(1, 0, "click", "gallery_link", href="a.jpg"),
        make_event(2, 849, "load", "modal"),
        make_event(3, 850, "load", "modal"),
        make_event(4, 1000, "click", "modal"),
        make_event(5, 1599, "click", "gallery_link", href="locked-out.jpg"),
        make_event(6, 1600, "click", "gallery_link", href="b.jpg"),
    ]


def test_sessions_are_emitted_on_close_or_at_end_of_feed(spark, tmp_path):
    partial_rows, final_rows = run_with_watermark_cutoff(
        spark, tmp_path, "stream_gallery_sessions", make_viewer_events(), cut_ms=1100
    )
    assert partial_rows == [(1, 1, 0, START_TIME, START_TIME + ms(1125), 1)]
    assert sorted(final_rows) == [
        *partial_rows,
        (6, 1, 0, START_TIME + ms(1600), None, 1),
    ]


@pytest.mark.parametrize("cut_ms", [900, 1100])
def test_image_reveal_waits_for_close_event_across_batches(spark, tmp_path, cut_ms):
    partial_rows, final_rows = run_with_watermark_cutoff(
        spark, tmp_path, "stream_image_reveal", make_viewer_events(), cut_ms
    )
    assert partial_rows == []
    assert [(row.event_id, row.revealed) for row in sorted(final_rows)] == [
        (2, True),
        (3, False),
    ]


def test_rejects_late_and_future_rows_but_accepts_row_at_lateness_limit(
    spark, tmp_path
):
    received_at = START_TIME + ms(TEN_MINUTES_MS)
    feed_dir = tmp_path / "feed"
    output_dir = tmp_path / "out"
    for i, offset_ms in enumerate([TEN_MINUTES_MS, TEN_MINUTES_MS + 0.001, -0.001, 0]):
        write_feed_file(
            feed_dir,
            "ui_events",
            [
                make_event(
                    i, offset_ms, "click", "body", view_id=i, received_at=received_at
                )
            ],
        )
    write_feed_file(
        feed_dir,
        "ui_events",
        [make_event(4, 0, "load", None, received_at=received_at + timedelta(days=2))],
    )
    cli_args = [f"--input={tmp_path}", f"--feed={feed_dir}", f"--output={output_dir}"]

    for _ in range(2):
        main(
            [
                "stream_click_throttle",
                *cli_args,
                "--files-per-batch=1",
                "--close-feed=ui_events",
            ]
        )

    assert_same_rows(
        spark.read.parquet(str(output_dir / "accepted_clicks")).select("event_id"),
        [(0,), (3,)],
    )
    rejected_df = spark.read.parquet(str(output_dir / "untimely_rows")).select(
        "event_id", "arrival"
    )
    assert_same_rows(rejected_df, [(1, "future"), (2, "late"), (4, "late")])


def test_rejects_rows_behind_watermark_or_after_end_of_feed(spark, tmp_path):
    hour_ms = 3_600_000
    watermark_ms = 3_600_000 - TEN_MINUTES_MS - 1000
    offsets_ms = [hour_ms, hour_ms, 0, watermark_ms, watermark_ms + 0.001, 2 * hour_ms]
    clicks = [
        make_event(i, offset_ms, "click", "body", view_id=i)
        for i, offset_ms in enumerate(offsets_ms, 1)
    ]
    cli_args = [
        f"--input={tmp_path}",
        f"--feed={tmp_path / 'feed'}",
        f"--output={tmp_path}",
        "--files-per-batch=1",
    ]
    for batch in (clicks[:1], clicks[1:2], clicks[2:5]):
        write_feed_file(tmp_path / "feed", "ui_events", batch)
    main(["stream_click_throttle", *cli_args, "--close-feed=ui_events"])
    write_file(
        tmp_path / "feed/ui_events/after the end.parquet", "ui_events", clicks[5:]
    )
    main(["stream_click_throttle", *cli_args])

    assert_same_rows(
        spark.read.parquet(str(tmp_path / "accepted_clicks")).select("event_id"),
        [(1,), (2,), (5,)],
    )
    rejected_df = spark.read.parquet(str(tmp_path / "untimely_rows")).select(
        "event_id", "arrival"
    )
    assert_same_rows(
        rejected_df, [(event_id, "out_of_order") for event_id in (3, 4, 6)]
    )


def test_lookup_reads_do_not_scale_with_idle_keys(spark, tmp_path):
    table = keyed_table.KeyedTable(spark, str(tmp_path), "id bigint, n bigint", ["id"])
    table.upsert(spark.range(50_000).selectExpr("id", "0L AS n"))
    with looking_up(table) as lookup:

        def increment_counters(version):
            table.upsert(
                lookup.rows(spark.range(-1, 10), before=version).selectExpr(
                    "id", "n + 1 AS n"
                ),
                version,
            )

        def count_lookup_requests():
            return sum(
                progress.numInputRows for progress in lookup.query.recentProgress
            )

        increment_counters(1)
        increment_counters(2)
        n_warmup_requests = count_lookup_requests()
        n_rows_read = count_rows_read(spark, lambda: increment_counters(3))
        n_requests = count_lookup_requests() - n_warmup_requests
    assert 0 < n_rows_read < 100 and 0 < n_requests < 100
    assert_same_rows(table.read().where("n > 0"), [(key, 3) for key in range(10)])


def test_job_with_trigger_interval_processes_new_files_until_stopped(
    spark, odd, timely, tmp_path
):
    source = StreamInput(spark, odd.folder, str(tmp_path / "feed"))
    output = StreamOutput(spark, str(tmp_path / "out"), every="1 second")
    fields = [vars(field) for field in odd.rows("form_fields")]
    write_feed_file(tmp_path / "feed", "form_fields", fields[:200])
    write_file(tmp_path / "next.parquet", "form_fields", fields[100:])
    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(STREAM_JOBS["stream_form_cleanup"], source, output)
        while not (spark.streams.active or job_future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            (tmp_path / "next.parquet").rename(
                tmp_path / "feed/form_fields/next.parquet"
            )
            query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(job_future.result(), streams.stream_form_cleanup(timely))
