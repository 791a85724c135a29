"""Tests for jobs that persist tables: output, rejected records, idempotency and failure recovery."""

import hashlib
import json
import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from siteloom.cli import BATCH_JOBS, STREAM_JOBS, main
from siteloom.plans import ingest, traffic
from siteloom.plans.sql import get_sql_statements
from siteloom.sources import keyed_table
from siteloom.sources.keyed_table import KeyedTable
from siteloom.sources.scratch import (
    CHECKPOINT_DIR,
    IterationCheckpoint,
    materialize,
    scratch_scope,
)
from tests.support.spark import count_rows_read
from tests.support.tables import assert_same_rows, make_event, write_tables


def read_output_table(spark, folder, table_name):
    return spark.read.parquet(str(folder / table_name))


def read_stylesheets(output_dir):
    """Return the site directory name and text of each stylesheet output file."""
    return [
        (path.parent.name, path.read_text("utf-8"))
        for path in output_dir.glob("style_sheets/*/part-*")
    ]


def test_page_ingest_preserves_exact_bytes(spark, tmp_path):
    files = {
        (1, 1): (" \r\n<p>é🌿\r\n", "ok"),
        (1, 2): (" \r\n<p>é🌿\r\n", "ok"),
        (1, 3): ("", "empty"),
        (2, 4): ("\t\n", "empty"),
        (2, 5): ("a < b { }", "not_markup"),
        (2, "notes"): ("<p>", "misnamed"),
    }
    input_dir = tmp_path / "raw pages"
    output_dir = tmp_path / "out"
    for (site_id, name), (text, _) in files.items():
        (input_dir / str(site_id)).mkdir(parents=True, exist_ok=True)
        (input_dir / str(site_id) / f"{name}.html").write_bytes(text.encode())

    for _ in range(2):
        report_df = ingest.site_folder_ingest(spark, str(input_dir), str(output_dir))

    expected = [
        (
            None if status == "misnamed" else name,
            site_id,
            status,
            len(text),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for (site_id, name), (text, status) in files.items()
    ]
    assert_same_rows(report_df, expected)
    assert_same_rows(
        read_output_table(spark, output_dir, "pages").select("content", "status"),
        [files[1, 1], files[1, 2]],
    )
    assert read_output_table(spark, output_dir, "rejected_pages").count() == 4


def test_page_ingest_discovers_files_at_any_depth(spark, tmp_path):
    for name in ("7/archive/2024/8.html", "9.html", "7/_SUCCESS", "7/.cache/1.html"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("<p>")
    report_df = ingest.site_folder_ingest(spark, f"{tmp_path}/")
    assert_same_rows(
        report_df.select("site_id", "file_id", "status"),
        [(7, 8, "ok"), (None, None, "misnamed")],
    )


def test_event_ingest_validates_and_deduplicates(spark, tmp_path):
    events = [
        (make_event(1, 0.001, "click", "body", href=" é\n", x=0.1), "ok"),
        (make_event(2, 86_400_000, "click", "body", href=""), "ok"),
        (make_event(3, 0, "CLICK", None), "unknown_kind"),
        (make_event(4, 0, "keydown", None), "no_area"),
        (make_event(5, 0, "keydown", "window"), "no_key"),
        (make_event(6, 0, "resize", "window", x=1.0), "no_position"),
        (
            make_event(7, 0, "load", "modal", received_at=datetime(2025, 1, 1)),
            "clock_ahead",
        ),
    ]
    lines = [json.dumps(row, default=datetime.isoformat) for row, _ in events]
    # Synthetic corrupt and incomplete lines.
    malformed_lines = [
        lines[0][:-1],
        "not json",
        '{"event_id": 8}',
        lines[1] + lines[1][:20],
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.jsonl").write_text(
        "\n".join([*lines, lines[0], *malformed_lines])
    )
    output_dir = tmp_path / "out"

    for _ in range(2):
        report_df = ingest.event_log_ingest(
            spark, str(tmp_path / "in"), str(output_dir)
        )

    expected = [
        (
            e["event_id"],
            1,
            e["ts"].date(),
            e["ts"],
            e.get("href"),
            e.get("x"),
            2 if e["event_id"] == 1 else 1,
            status,
        )
        for e, status in events
    ]
    assert_same_rows(report_df, expected)
    assert {path.name for path in output_dir.glob("events/event_date=*")} == {
        "event_date=2025-03-10",
        "event_date=2025-03-11",
    }
    assert (
        read_output_table(spark, output_dir, "events").count(),
        read_output_table(spark, output_dir, "rejected_events").count(),
    ) == (2, 5)
    assert_same_rows(
        read_output_table(spark, output_dir, "unreadable_lines"),
        [(line, 1) for line in malformed_lines],
    )


def test_incremental_ingest_appends_events_and_rejects_conflicting_ids(spark, tmp_path):
    day_ms, output_dir = 86_400_000, tmp_path / "out"
    batches = [
        [
            make_event(1, 0, "click", "body"),
            make_event(2, day_ms + 5, "click", "body", href="stored"),
        ],
        [
            make_event(2, day_ms + 5, "click", "body", href="stored"),
            make_event(2, day_ms, "click", "body", href="rival"),
            make_event(3, day_ms + 1, "click", "body", href="later"),
            make_event(3, day_ms, "click", "body", href="first"),
        ],
    ]
    for i in (0, 1, 1):
        (input_dir := tmp_path / str(i)).mkdir(exist_ok=True)
        (input_dir / "a.jsonl").write_text(
            "\n".join(json.dumps(row, default=datetime.isoformat) for row in batches[i])
        )
        ingest.event_log_ingest(spark, str(input_dir), str(output_dir))

    assert_same_rows(
        read_output_table(spark, output_dir, "events").select("event_id", "href"),
        [(1, None), (2, "stored"), (3, "first")],
    )
    rejected_df = read_output_table(spark, output_dir, "rejected_events").select(
        "href", "status"
    )
    assert_same_rows(
        rejected_df, [("rival", "conflicting_id"), ("later", "conflicting_id")]
    )


def write_event_folder(folder, events, *extra_lines):
    """Create ``folder`` with one JSON Lines file of ``events`` followed by ``extra_lines``, and return its path."""
    folder.mkdir()
    lines = [json.dumps(row, default=datetime.isoformat) for row in events]
    (folder / "a.jsonl").write_text(
        "".join(f"{line}\n" for line in [*lines, *extra_lines])
    )
    return str(folder)


@pytest.mark.parametrize(("n_rivals", "n_passes"), [(0, 4), (1, 5)])
def test_rejecting_invalid_lines_does_not_rescan_valid_rows(
    spark, tmp_path, n_rivals, n_passes
):
    valid_events = [make_event(i, i, "click", "body") for i in range(1000)]
    invalid_events = [
        make_event(-1, 0, "click", None),
        *[make_event(0, 5, "click", "body")] * n_rivals,
    ]
    # The malformed lines are synthetic.
    input_dir = write_event_folder(
        tmp_path / "in",
        valid_events + invalid_events,
        *[f"not json {i}" for i in range(10)],
    )
    n_rows_read = count_rows_read(
        spark, lambda: ingest.event_log_ingest(spark, input_dir).collect()
    )
    assert n_rows_read // len(valid_events) == n_passes


def test_id_conflicts_ignore_invalid_events_and_all_lines_are_counted(spark, tmp_path):
    original = make_event(1, 1, "click", "body", href=None)
    conflicting = make_event(1, 86_400_000, "click", "body", href="")
    invalid = make_event(1, 0, "click", None)
    missing_id = make_event(None, 0, "click", "body")
    # The blank and incomplete lines are synthetic.
    input_dir = write_event_folder(
        tmp_path / "in",
        [original, conflicting, conflicting, invalid, invalid, missing_id],
        "",
        "",
        "null",
    )
    output_dir = tmp_path / "out"

    for _ in range(2):
        report_df = ingest.event_log_ingest(spark, input_dir, str(output_dir))

    columns = ["event_id", "href", "n_lines", "status"]
    expected = [
        (1, None, 1, "ok"),
        (1, "", 2, "conflicting_id"),
        (1, None, 2, "no_area"),
    ]
    assert_same_rows(report_df.select(columns), expected)
    events_df = read_output_table(spark, output_dir, "events")
    rejected_df = read_output_table(spark, output_dir, "rejected_events")
    assert_same_rows(events_df.select(columns), expected[:1])
    assert_same_rows(rejected_df.select(columns), expected[1:])
    assert (
        events_df.columns[-5:]
        == rejected_df.columns[-5:]
        == ["y", "n_lines", "digest", "status", "event_date"]
    )
    expected_malformed = [
        (json.dumps(missing_id, default=datetime.isoformat), 1),
        ("", 2),
        ("null", 1),
    ]
    assert_same_rows(
        read_output_table(spark, output_dir, "unreadable_lines"), expected_malformed
    )


@pytest.mark.parametrize("lines", [[], ["not json"]])
def test_ingest_without_events_returns_empty_report(spark, tmp_path, lines):
    report_df = ingest.event_log_ingest(
        spark, write_event_folder(tmp_path / "in", [], *lines), str(tmp_path / "out")
    )
    assert report_df.collect() == []
    assert read_output_table(
        spark, tmp_path / "out", "unreadable_lines"
    ).count() == len(lines)


def test_late_event_updates_its_site_day_without_full_scan(spark, tmp_path):
    timestamp_exprs = ["TIMESTAMP_NTZ '2025-03-10' AS ts", "ts AS received_at"]
    history_df = spark.range(600_000).selectExpr(
        "id AS event_id", "id % 300 AS site_id", "id AS view_id", *timestamp_exprs
    )
    history_df.write.parquet(str(tmp_path / "history/ui_events.parquet"))
    late_tables = write_tables(
        tmp_path / "late", ui_events=[make_event(-1, 0, "click", "toggle", site_id=7)]
    )
    traffic.daily_engagement_load(spark, str(tmp_path / "history"), str(tmp_path))

    def load_late_event():
        return traffic.daily_engagement_load(
            spark, late_tables.folder, str(tmp_path), "2025-03-10 06:00:00"
        )

    assert 2000 < count_rows_read(spark, load_late_event) < 100_000
    assert load_late_event().where("site_id = 7").select(
        "n_events", "n_toggles"
    ).collect() == [(2001, 1)]


def test_publish_merge_is_order_independent_and_idempotent(spark, odd, tmp_path):
    files, changes = (
        [vars(row) for row in odd.rows(name)] for name in ("site_files", "file_changes")
    )
    changes.sort(key=lambda change: (change["changed_at"], change["change_id"]))
    output_dir = tmp_path / "out"
    for i, batch in enumerate([changes[50:100], changes[100:], changes[:50]]):
        batch_tables = write_tables(
            tmp_path / str(i), site_files=files, file_changes=batch
        )
        ingest.site_publish_merge(spark, batch_tables.folder, str(output_dir))
    paths_before_rerun = set(output_dir.glob("published_files/**/*"))

    result_df = ingest.site_publish_merge(spark, odd.folder, str(output_dir))

    assert_same_rows(result_df, odd.sql(get_sql_statements()["site_publish_merge"])[1])
    assert set(output_dir.glob("published_files/**/*")) == paths_before_rerun
    assert {
        row.reason
        for row in read_output_table(spark, output_dir, "rejected_changes").collect()
    } == {"unknown_kind", "unsafe_path"}


def test_engagement_load_handles_failed_repeated_overlapping_and_reordered_runs(
    spark, odd, tmp_path, monkeypatch
):
    def load(*period):
        return traffic.daily_engagement_load(spark, odd.folder, str(tmp_path), *period)

    def fail_upsert(*_):
        raise InterruptedError

    load("2025-03-17", None)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_upsert)
        load(None, "2025-03-17")
    load(None, "2025-03-17")
    load("2025-03-17", None)
    result_df = load("2025-03-09 03:00:00", "2025-03-25")
    assert_same_rows(
        result_df, odd.sql(get_sql_statements()["daily_engagement_upsert"])[1]
    )


def test_keyed_table_is_consistent_after_partial_write_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "UPSERTS_PER_MERGE", 3)
    table = KeyedTable(spark, str(tmp_path), "key int, value string", ["key"])

    def upsert(*rows, version=None):
        table.upsert(
            spark.createDataFrame(list(rows), table.schema),
            version,
            obsolete=F.col("value") == "stale",
        )

    assert table.read().collect() == []
    upsert((1, "a"), (2, "a"), (3, "stale"))
    upsert((2, "half written"))
    (tmp_path / "1-1/_SUCCESS").unlink()
    assert_same_rows(table.read(), [(1, "a"), (2, "a"), (3, "stale")])
    upsert((2, "b"))
    upsert((2, "repeated"), version=1)
    upsert((2, "c"), (4, None))
    upsert((1, "d"))
    assert_same_rows(table.read(), [(1, "d"), (2, "c"), (4, None)])
    assert_same_rows(
        table.read(before=2, only=spark.createDataFrame([(2,), (2,)], "key int")),
        [(2, "b")],
    )


def test_small_upserts_are_compacted_without_rewriting_large_base(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "UPSERTS_PER_MERGE", 3)
    table = KeyedTable(spark, str(tmp_path), "key bigint, value bigint", ["key"])
    table.upsert(spark.range(50_000).selectExpr("id AS key", "0L AS value"))
    for version in range(1, 7):
        table.upsert(
            spark.range(version, version + 2).selectExpr(
                "id AS key", f"{version}L AS value"
            )
        )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["0-0", "1-5", "6-6"]
    assert table.read().count() == 50_000
    assert_same_rows(
        table.read().where("value > 0"), [(key, min(key, 6)) for key in range(1, 8)]
    )
    assert_same_rows(
        table.read(before=6).where("value > 0"),
        [(key, min(key, 5)) for key in range(1, 7)],
    )


def test_run_deletes_only_its_own_superseded_versions(spark, tmp_path):
    for versions in (range(3), range(3, 8)):
        table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
        for version in versions:
            table.replace(spark.range(version), version)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "0-1",
        "0-2",
        "0-6",
        "0-7",
    ]
    assert (table.read().count(), table.read(before=7).count()) == (7, 6)


def test_scratch_scope_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    with scratch_scope(spark):
        scratch_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scratch_file.exists() and scratch_file.is_relative_to(
            spark.conf.get(CHECKPOINT_DIR, "/")
        )
    assert not scratch_file.exists()


def test_iteration_checkpoint_retains_only_latest_state(spark):
    checkpoint = IterationCheckpoint()
    initial_df = checkpoint.store(spark.range(3))
    initial_file = Path(initial_df.inputFiles()[0].removeprefix("file://"))
    assert_same_rows(checkpoint.store(initial_df.where("id > 1")), [(2,)])
    assert not initial_file.exists()


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("nav_menu_render", "nav_menus"),
        ("gallery_viewer_sessions", "viewer_sessions"),
        ("panel_sessions", "panel_sessions"),
        ("form_submit_payloads", "form_payloads"),
        ("page_setup", "page_setup"),
        ("reorder_replay", "block_order"),
        ("next_page_model", "next_pages"),
        ("tiered_sizes", "tiered_sizes"),
    ],
)
def test_cli_rerun_overwrites_table(spark, sample, odd, tmp_path, job, table):
    for source in (sample, odd):
        main([job, "--input", source.folder, "--output", str(tmp_path)])
    assert_same_rows(
        read_output_table(spark, tmp_path, table),
        BATCH_JOBS[job](spark, odd.folder).collect(),
    )


def test_cli_forwards_options_to_job(spark, odd, tmp_path):
    main(
        [
            "click_throttle",
            "--input",
            odd.folder,
            "--output",
            str(tmp_path),
            "--lock-ms",
            "2000",
        ]
    )
    expected_df = BATCH_JOBS["click_throttle"](spark, odd.folder, lock_ms=2000)
    assert_same_rows(
        read_output_table(spark, tmp_path, "click_throttle"), expected_df.collect()
    )


def test_click_throttle_rejects_zero_lock_duration(spark, odd):
    with pytest.raises(ValueError, match="at least 1 ms"):
        BATCH_JOBS["click_throttle"](spark, odd.folder, lock_ms=0)


def test_docs_list_every_job():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")
    assert [
        name for name in [*BATCH_JOBS, *STREAM_JOBS] if f"| `{name}` |" not in jobs_doc
    ] == []


def test_cli_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {*BATCH_JOBS, *STREAM_JOBS} <= set(capsys.readouterr().out.split())
