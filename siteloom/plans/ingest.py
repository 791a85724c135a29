"""Jobs that ingest raw files and change logs into tables and quarantine invalid records."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from siteloom.functions.events import EVENT_KINDS
from siteloom.functions.text import trim_space
from siteloom.operators.joins import skew_join
from siteloom.operators.revisions import (
    FILE_KEY,
    REVISION_SCHEMA,
    change_rejection_reason,
    get_newer_revisions,
    build_initial_revisions,
)
from siteloom.session import run_concurrently
from siteloom.sources.json_lines import RAW_LINE, read_json_lines
from siteloom.sources.keyed_table import KeyedTable
from siteloom.sources.page_folder import read_page_folder
from siteloom.sources.scratch import (
    materialize,
    materialize_and_count,
    materialize_partitioned,
)
from siteloom.sources.tables import (
    append_table,
    resolve_output_dir,
    read_table,
    overwrite_table,
    read_table_or_empty,
)

PUBLISHED_FILE_SCHEMA = (
    f"{REVISION_SCHEMA}, size_bytes bigint, sha256 string, content string"
)
REQUIRED_EVENT_FIELDS = ("event_id", "site_id", "view_id", "ts", "received_at", "kind")


def site_folder_ingest(
    spark: SparkSession, input_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the page files under ``<input_dir>/<site_id>/`` and report each file's status, length and digest.

    Files with markup are written to ``pages``. Files that are 'empty', 'not_markup' or 'misnamed' (the directory or
    file name is not a valid ID) are written to ``rejected_pages`` with that status.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    content = F.col("content")
    status = (
        F.when(F.isnull("site_id") | F.isnull("file_id"), "misnamed")
        .when(content.rlike("<[A-Za-z]"), "ok")
        .when(trim_space(content) == "", "empty")
        .otherwise("not_markup")
    )
    metadata_cols = {
        "status": status,
        "n_chars": F.length(content).cast("bigint"),
        "sha256": F.sha2(content, 256),
    }
    files = materialize(read_page_folder(spark, input_dir).withColumns(metadata_cols))
    pages, rejected = run_concurrently(
        spark,
        lambda: overwrite_table(files.where(F.col("status") == "ok"), out_dir, "pages"),
        lambda: overwrite_table(
            files.where(F.col("status") != "ok"), out_dir, "rejected_pages"
        ),
    )
    return pages.unionByName(rejected).select("file_id", "site_id", *metadata_cols)


def event_log_ingest(
    spark: SparkSession, input_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally ingest the JSON Lines files in ``input_dir`` and report each event's status and line count.

    Valid events are deduplicated and appended to ``events``, partitioned by date. Events that fail validation go to
    ``rejected_events`` with their status, and malformed lines go to ``unreadable_lines`` verbatim. Only new rows are
    appended, so a load is idempotent and resumable, and only the affected date partitions are read. If different valid
    events share an ID within those partitions, the already stored event takes precedence, otherwise the earliest
    received. The others are rejected as 'conflicting_id'.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    lines = read_json_lines(spark, input_dir, "ui_events", REQUIRED_EVENT_FIELDS)
    fields = lines.drop(RAW_LINE).columns
    metadata_cols = {
        "event_date": F.col("ts").cast("date"),
        "digest": F.xxhash64(*fields, *map(F.isnull, fields)),
    }
    deduplicated = lines.groupBy(*lines.columns).agg(F.count("*").alias("n_lines"))
    observation = Observation()
    is_ok = F.col("status") == "ok"
    partition = (
        F.when(F.isnotnull(RAW_LINE), "unreadable")
        .when(is_ok, "valid")
        .otherwise("invalid")
    )
    validated = (
        deduplicated.withColumns(metadata_cols)
        .withColumn("status", _event_status())
        .withColumn("part", partition)
    )
    records = materialize_partitioned(
        validated.observe(observation, F.collect_set("event_date").alias("dates")),
        "part",
        n_parts=3,
    )

    def select_events(*partitions: str) -> DataFrame:
        return records.where(F.col("part").isin(*partitions)).drop(RAW_LINE, "part")

    def read_existing(table: str) -> DataFrame:
        existing = read_table_or_empty(
            spark, f"{out_dir}/{table}", select_events("valid").schema
        )
        return existing.where(F.col("event_date").isin(list(observation.get["dates"])))

    def append_new_events(df: DataFrame, table: str) -> None:
        new_events = df.join(read_existing(table), ["event_id", "digest"], "left_anti")
        append_table(
            new_events.select(*df.columns), f"{out_dir}/{table}", ["event_date"]
        )

    def append_unreadable_lines() -> None:
        unreadable = records.where(F.col("part") == "unreadable").select(
            RAW_LINE, "n_lines"
        )
        path = f"{out_dir}/unreadable_lines"
        append_table(
            unreadable.join(
                read_table_or_empty(spark, path, unreadable.schema),
                RAW_LINE,
                "left_anti",
            ),
            path,
        )

    resolved_conflicts = materialize(
        _resolve_event_id_conflicts(select_events("valid"), read_existing("events"))
    )

    def flag_conflicts(df: DataFrame, how: str = "left") -> DataFrame:
        status = F.when(
            is_ok & (F.col("digest") != F.col("winner")), "conflicting_id"
        ).otherwise(F.col("status"))
        return (
            skew_join(df, resolved_conflicts, ["event_id"], how)
            .withColumn("status", status)
            .drop("winner")
        )

    # If there are no ID conflicts, Spark eliminates this inner join without scanning the events.
    conflicting = flag_conflicts(select_events("valid"), "inner").where(~is_ok)
    run_concurrently(
        spark,
        lambda: append_new_events(
            flag_conflicts(select_events("valid")).where(is_ok), "events"
        ),
        lambda: append_new_events(
            select_events("invalid").unionByName(conflicting), "rejected_events"
        ),
        append_unreadable_lines,
    )
    report = flag_conflicts(select_events("valid", "invalid"))
    return report.select(
        "event_id", "site_id", "event_date", "ts", "href", "x", "n_lines", "status"
    )


def site_publish_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the change log of uploads and deletions into ``published_files`` and return the non-deleted files.

    The first run initializes the table from ``site_files``. After that, only changed files are upserted, so replaying
    the same log upserts nothing. Invalid changes are written to ``rejected_changes`` with their rejection reason.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    table = KeyedTable(
        spark, f"{out_dir}/published_files", PUBLISHED_FILE_SCHEMA, FILE_KEY
    )
    digest = F.sha2("content", 256)
    if not table.exists():
        table.upsert(
            build_initial_revisions(
                read_table(spark, data_dir, "site_files")
            ).withColumn("sha256", digest)
        )
    changes = read_table(spark, data_dir, "file_changes")
    invalid = changes.withColumn("reason", change_rejection_reason()).where(
        F.isnotnull("reason")
    )
    overwrite_table(invalid.distinct(), out_dir, "rejected_changes")
    revisions, n_revisions = materialize_and_count(
        get_newer_revisions(changes, table.read(only=changes))
    )
    if n_revisions:
        table.upsert(revisions.withColumn("sha256", digest))
    outcome = (
        F.when(F.isnull("change_id"), "kept")
        .when(F.col("published"), "updated")
        .otherwise("inserted")
    )
    active_files = table.read().where(~F.col("deleted"))
    return active_files.select(
        *FILE_KEY, "modified_at", "size_bytes", "sha256", outcome.alias("outcome")
    )


def _resolve_event_id_conflicts(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each ``event_id`` shared by different events, with the digest of the event to keep as ``winner``."""
    candidates = existing.withColumn("is_new", F.lit(False)).unionByName(
        incoming.withColumn("is_new", F.lit(True))
    )
    winner = F.min(F.struct("is_new", "received_at", "digest"))["digest"]
    return (
        candidates.groupBy("event_id")
        .agg(F.when(F.min("digest") != F.max("digest"), winner).alias("winner"))
        .dropna()
    )


def _event_status() -> Column:
    kind = F.col("kind")
    return (
        F.when(~kind.isin(*EVENT_KINDS), "unknown_kind")
        .when(F.isnull("area"), "no_area")
        .when(kind.isin("keypress", "keydown") & F.isnull("key_code"), "no_key")
        .when(
            kind.isin("resize", "touchstart", "touchmove")
            & (F.isnull("x") | F.isnull("y")),
            "no_position",
        )
        .when(F.col("ts") > F.col("received_at"), "clock_ahead")
        .otherwise("ok")
    )
