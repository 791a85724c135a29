"""Resolve file revisions from uploads and deletions that may arrive out of order.

A revision is a file's state at ``modified_at``: initially published (null ``change_id``), uploaded or ``deleted``.
Deletions are retained as tombstones, so that a late-arriving older upload cannot restore a deleted file.
``published`` indicates whether the file existed before the first change.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteloom.functions.urls import is_safe_path
from siteloom.operators.joins import skew_join
from siteloom.operators.sequences import Sequences, next_value, place
from siteloom.sources.scratch import materialize

FILE_KEY = ("site_id", "path")
REVISION_SCHEMA = "site_id bigint, path string, modified_at timestamp_ntz, change_id bigint, deleted boolean, published boolean"


def change_rejection_reason() -> Column:
    """Return the rejection reason for a change log row, or null if the row is valid."""
    is_known_kind = F.col("change_kind").isin("put", "delete").eqNullSafe(True)
    return F.when(~is_known_kind, "unknown_kind").when(
        ~is_safe_path(F.col("path")), "unsafe_path"
    )


def build_initial_revisions(files: DataFrame) -> DataFrame:
    """Convert published files to their initial revisions."""
    initial_columns = {
        "change_id": F.lit(None).cast("bigint"),
        "deleted": F.lit(False),
        "published": F.lit(True),
    }
    return files.select(*FILE_KEY, "modified_at", "size_bytes", "content").withColumns(
        initial_columns
    )


def get_newer_revisions(changes: DataFrame, stored_revisions: DataFrame) -> DataFrame:
    """Return each file's latest valid change as a revision, unless its stored revision is at least as recent."""
    # On equal timestamps, the published file takes precedence over a change.
    recency = F.struct(
        "modified_at", F.col("change_id").isNull().alias("wins_ties"), "change_id"
    )
    is_delete = F.col("change_kind") == "delete"
    content = F.when(~is_delete, F.col("content"))
    revision = F.struct(
        "modified_at",
        "change_id",
        is_delete.alias("deleted"),
        "size_bytes",
        content.alias("content"),
    )
    latest_revisions = (
        changes.where(change_rejection_reason().isNull())
        .withColumnRenamed("changed_at", "modified_at")
        .groupBy(*FILE_KEY)
        .agg(F.max_by(revision, recency).alias("revision"))
        .select(*FILE_KEY, "revision.*")
    )
    stored_state = stored_revisions.select(
        *FILE_KEY, "published", recency.alias("stored_recency")
    )
    return (
        latest_revisions.join(stored_state, list(FILE_KEY), "left")
        .where(F.col("stored_recency").isNull() | (recency > F.col("stored_recency")))
        .fillna({"published": False})
        .drop("stored_recency")
    )


def get_current_files(files: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the files (site_id, path, content) that exist after applying all changes."""
    newer_revisions = materialize(
        get_newer_revisions(changes, build_initial_revisions(files))
    )
    unchanged_files = files.select(*FILE_KEY, "content").join(
        newer_revisions.select(*FILE_KEY), list(FILE_KEY), "left_anti"
    )
    return unchanged_files.unionByName(
        newer_revisions.where(~F.col("deleted")).select(*unchanged_files.columns)
    )


def get_effective_changes(files: DataFrame, changes: DataFrame) -> DataFrame:
    """Return deduplicated valid changes without content, excluding any made at or before the file's publication."""
    is_delete = (F.col("change_kind") == "delete").alias("deleted")
    valid_changes = changes.where(change_rejection_reason().isNull()).select(
        *FILE_KEY, "changed_at", "change_id", is_delete, "size_bytes"
    )
    joined = skew_join(
        valid_changes.distinct(),
        files.select(*FILE_KEY, "modified_at"),
        FILE_KEY,
        "left",
    )
    return joined.where(
        F.isnull("modified_at") | (F.col("changed_at") > F.col("modified_at"))
    ).drop("modified_at")


def build_version_history(files: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of file revisions with a zero-based ``version_no``, ``valid_from`` and ``valid_to``.

    ``valid_to`` is exclusive, and null for a file's current revision.
    """
    initial_revisions = (
        build_initial_revisions(files)
        .drop("content", "published")
        .withColumnRenamed("modified_at", "valid_from")
    )
    effective_changes = get_effective_changes(files, changes).withColumnRenamed(
        "changed_at", "valid_from"
    )
    history = Sequences.of(
        materialize(initial_revisions.unionByName(effective_changes)),
        FILE_KEY,
        ["valid_from", "change_id"],
    )
    versions = history.running(
        version_no=place(), valid_to=next_value(F.col("valid_from"))
    ).rows
    return versions.select(
        *FILE_KEY,
        "version_no",
        "valid_from",
        "valid_to",
        "change_id",
        "deleted",
        "size_bytes"
    )
