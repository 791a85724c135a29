"""Jobs that analyze how file uploads and deletions affect sites and their visitors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteloom.functions.urls import is_page, is_style_sheet
from siteloom.operators import links, revisions
from siteloom.session import run_concurrently
from siteloom.sources.scratch import materialize
from siteloom.sources.tables import read_table, read_views, use_all_cores


def file_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each file's version history, including deletions, with a validity interval per version."""
    files = read_table(spark, data_dir, "site_files")
    changes = read_table(spark, data_dir, "file_changes")
    return revisions.build_version_history(files, changes)


def dead_link_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find link clicks whose target file was deleted or not yet published at click time."""
    events = read_table(spark, data_dir, "ui_events")
    views = read_views(spark, data_dir, "site_id", "path")
    dead_clicks = links.dead_clicks(
        events, views, file_version_history(spark, data_dir)
    )
    return dead_clicks.select(
        "event_id", "view_id", "site_id", "ts", "target", "reason"
    )


def asset_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current pages that need rechecking because they load a changed asset, directly or through imports.

    Pages and style sheets are evaluated after applying all uploads and deletions. Deleted assets count as changed.
    """
    files = read_table(spark, data_dir, "site_files")
    changes = read_table(spark, data_dir, "file_changes")
    changed_assets = (
        revisions.get_effective_changes(files, changes)
        .groupBy("site_id", F.col("path").alias("asset"))
        .agg(F.max("changed_at").alias("last_changed_at"))
    )
    assets, current_files = run_concurrently(
        spark,
        lambda: materialize(changed_assets),
        lambda: revisions.get_current_files(files, changes),
    )
    pages = use_all_cores(current_files.where(is_page(F.col("path"))))
    return links.dependent_pages(
        pages, current_files.where(is_style_sheet(F.col("path"))), assets
    )
