"""Jobs that report on visitors and their engagement."""

import re
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteloom.functions.events import is_image_request, is_link_click, is_panel_toggle
from siteloom.functions.times import timestamp_literal
from siteloom.operators import statistics
from siteloom.operators.content import extract_image_refs
from siteloom.operators.joins import skew_join
from siteloom.operators.visits import (
    compute_fallback_traffic,
    attribute_conversions,
    sessionize_views,
)
from siteloom.sources.keyed_table import KeyedTable
from siteloom.sources.tables import (
    load_pages,
    resolve_output_dir,
    read_table,
    read_views,
    overwrite_table,
)

ENGAGEMENT_SCHEMA = """
    site_id bigint, event_date date, n_events bigint, n_views bigint, n_media_clicks bigint, n_toggles bigint,
    last_ts timestamp_ntz"""

_SITE_DAY_KEY = ("site_id", "event_date")
# If a load affects more sites than this on one date, that date partition is scanned in full.
MAX_PUSHDOWN_SITES = 100


def visitor_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize page views into visits, with each visit's entry, exit and navigation clicks."""
    return sessionize_views(
        read_table(spark, data_dir, "page_views"),
        read_table(spark, data_dir, "ui_events"),
    )


def form_submit_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each site's form submissions to pages using first-touch, last-touch and linear attribution."""
    return attribute_conversions(
        read_table(spark, data_dir, "page_views"),
        read_table(spark, data_dir, "form_fields"),
    )


def image_fallback_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the views and images that depend on the background image fallback, per site and browser."""
    views = read_views(spark, data_dir, "site_id", "path", "browser", "object_fit")
    return compute_fallback_traffic(
        views, extract_image_refs(load_pages(spark, data_dir, "site_id", "path"))
    )


def approx_frequent_links(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter URLs that receive at least ``share`` of all link clicks, without a counter per URL."""
    clicks = read_table(spark, data_dir, "ui_events").where(is_link_click())
    frequent_links = statistics.frequent_values(
        clicks.select("event_id", "href").distinct(), "href", share
    )
    return frequent_links.withColumnRenamed("n", "n_clicks")


def approx_rolling_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate daily and rolling 7-day distinct visitors per site from sketches written to ``daily_visitors``."""
    daily_sketches = (
        read_table(spark, data_dir, "page_views")
        .where(F.col("visitor_id").isNotNull())
        .groupBy("site_id", F.col("started_at").cast("date").alias("view_date"))
        .agg(statistics.distinct_sketch("visitor_id").alias("sketch"))
    )
    reach = statistics.rolling_distinct(
        overwrite_table(daily_sketches, out_dir, "daily_visitors"),
        "site_id",
        "view_date",
        days=7,
    )
    return reach.withColumnsRenamed(
        {"on_date": "visitors_1d", "in_window": "visitors_7d"}
    )


def daily_engagement_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    received_from: str | None = None,
    received_before: str | None = None,
) -> DataFrame:
    """Incrementally update ``daily_engagement`` with the events received in one period and return the table.

    Distinct view counts are not additive across loads, so each load stages a projection of its events in
    ``engagement_events``, partitioned by date and sorted by site. All affected site-days, regardless of age, are then
    recomputed from the staged events and upserted. Loads are idempotent: they can be rerun, be resumed, overlap or
    run out of order without double counting.
    """
    events = read_table(spark, data_dir, "ui_events")
    if received_from:
        events = events.where(F.col("received_at") >= timestamp_literal(received_from))
    if received_before:
        events = events.where(F.col("received_at") < timestamp_literal(received_before))
    facts = events.select(
        "event_id",
        "site_id",
        "view_id",
        "ts",
        is_image_request().alias("is_media_click"),
        is_panel_toggle().alias("is_toggle"),
        F.col("ts").cast("date").alias("event_date"),
    )
    period = re.sub(
        r"[^\w.-]", "-", f"{received_from or 'start'}_to_{received_before or 'end'}"
    )
    period_path = f"engagement_events/period={period}"
    affected_keys = (
        overwrite_table(
            facts, out_dir, period_path, ["event_date"], sort_by=["site_id"]
        )
        .select(*_SITE_DAY_KEY)
        .distinct()
    )
    staged_events = (
        spark.read.schema(facts.schema)
        .parquet(f"{out_dir}/engagement_events")
        .select(*facts.columns)
    )
    summary = KeyedTable(
        spark, f"{out_dir}/daily_engagement", ENGAGEMENT_SCHEMA, _SITE_DAY_KEY
    )
    summary.upsert(
        _aggregate_engagement(
            _filter_to_affected_site_days(staged_events, affected_keys)
        )
    )
    return summary.read()


def daily_engagement_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period_ends: Sequence[str] = ("2025-03-17", "2025-03-24"),
) -> DataFrame:
    """Build the daily engagement table with one load per arrival period and a final load for the remaining events."""
    out_dir = resolve_output_dir(spark, out_dir)
    for received_from, received_before in pairwise([None, *period_ends, None]):
        summary = daily_engagement_load(
            spark, data_dir, out_dir, received_from, received_before
        )
    return summary


def _filter_to_affected_site_days(
    events: DataFrame, affected_keys: DataFrame
) -> DataFrame:
    """Filter ``events`` to the site-days in ``affected_keys``, pushing date and site predicates down to the scan."""
    ranked = affected_keys.withColumn(
        "n", F.row_number().over(Window.partitionBy("event_date").orderBy("site_id"))
    )
    by_date = (
        ranked.where(F.col("n") <= MAX_PUSHDOWN_SITES + 1)
        .groupBy("event_date")
        .agg(F.collect_list("site_id"))
    )
    sites_by_date = dict(by_date.collect())
    pushdown_sites_by_date = {
        date: sites
        for date, sites in sites_by_date.items()
        if len(sites) <= MAX_PUSHDOWN_SITES
    }
    full_scan_events = events.where(
        F.col("event_date").isin(
            [date for date in sites_by_date if date not in pushdown_sites_by_date]
        )
    )
    site_filter = F.col("site_id").isin(set().union(*pushdown_sites_by_date.values()))
    return skew_join(
        full_scan_events.union(
            events.where(
                F.col("event_date").isin([*pushdown_sites_by_date]) & site_filter
            )
        ),
        affected_keys,
        _SITE_DAY_KEY,
    )


def _aggregate_engagement(facts: DataFrame) -> DataFrame:
    return (
        facts.distinct()
        .groupBy(*_SITE_DAY_KEY)
        .agg(
            F.count("*").alias("n_events"),
            F.count_distinct("view_id").alias("n_views"),
            F.count_if("is_media_click").alias("n_media_clicks"),
            F.count_if("is_toggle").alias("n_toggles"),
            F.max("ts").alias("last_ts"),
        )
    )
