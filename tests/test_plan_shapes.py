"""Tests for physical plan properties that determine whether a job scales to 1000x the data volume."""

import re

import pytest
from pyspark.sql import functions as F

from siteloom.cli import BATCH_JOBS
from siteloom.operators import content, navigation
from siteloom.operators.joins import skew_join
from siteloom.session import changed_settings
from siteloom.sources.tables import read_table
from tests.support.spark import get_physical_plan

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "40",
}


def test_skew_join_splits_hot_key_between_aggregations(spark):
    site_id = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).alias("site_id")
    )
    events_df = spark.range(0, 200_000, 1, 8).select(
        site_id, F.xxhash64("id").alias("payload")
    )
    site_settings_df = (
        spark.range(3000).groupBy(site_id).agg(F.max("id").alias("setting"))
    )
    with changed_settings(spark, LARGE_TABLE_CONF):
        result_df = (
            skew_join(events_df, site_settings_df, ["site_id"], "left")
            .groupBy("site_id")
            .max("payload", "setting")
        )
        result_df.collect()
    assert "skew=true" in get_physical_plan(result_df)


def test_skew_join_does_not_match_null_keys(spark):
    df = spark.createDataFrame([(1,), (None,)], "key int")
    assert skew_join(df, df, ["key"]).collect() == [(1,)]
    assert skew_join(df, df, ["key"], "left_anti").collect() == [(None,)]


@pytest.mark.parametrize(
    "operator",
    [
        navigation.nav_links,
        content.page_outline,
        content.element_tree,
        content.media_links,
        content.form_controls,
    ],
)
def test_page_extraction_parses_once_without_shuffle(spark, sample, operator):
    plan = get_physical_plan(
        operator(
            read_table(spark, sample.folder, "site_files").select("file_id", "content")
        )
    )
    assert "Exchange" not in plan and plan.count("MapInArrow") == 1


@pytest.mark.parametrize("job", ["panel_toggle_state", "prioritize_blocks"])
def test_deduplication_and_windows_share_one_shuffle(spark, sample, job):
    assert (
        get_physical_plan(BATCH_JOBS[job](spark, sample.folder)).count("Exchange") == 1
    )


def test_event_scan_uses_predicate_pushdown_and_column_pruning(spark, sample):
    with changed_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(BATCH_JOBS["click_throttle"](spark, sample.folder))
    assert "EqualTo(kind,click)" in plan
    assert (
        "ReadSchema: struct<event_id:bigint,view_id:bigint,ts:timestamp_ntz,kind:string>"
        in plan
    )


def test_top_images_applies_group_limit_before_shuffle(spark, sample):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(BATCH_JOBS["gallery_top_images"](spark, sample.folder)),
    )
