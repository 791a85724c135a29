"""Jobs that analyze viewport widths and site-defined breakpoints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteloom.functions.ranges import OPERATORS, matching_intervals, tiered_value
from siteloom.operators import range_sweeps, ranges, statistics, visits
from siteloom.operators.clustering import cluster_ranges
from siteloom.operators.variants import fan_out
from siteloom.sources.tables import read_table, read_views, overwrite_table

# Theme sizes: a base value, then (max viewport width, value) tiers. The last matching tier takes precedence.
BASE_FONT_PT = 18
FONT_TIERS = ((1920, 13), (1152, 14), (736, 12), (480, 11))
BASE_GUTTER_REM = 2.0
GUTTER_TIERS = ((1920, 2.0), (1280, 1.5), (1152, 1.5), (736, 1.25), (480, 1.25))

VIEWPORT_PERCENTILES = (5, 25, 50, 75, 95)


def page_setup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the initial state of each page view and write it to ``page_setup``."""
    columns = [
        "site_id",
        "browser",
        "mobile",
        "object_fit",
        "started_at",
        "load_ms",
        "width",
    ]
    initial_state = visits.page_setup(
        read_views(spark, data_dir, *columns),
        _read_site_ranges(spark, data_dir, "script"),
    )
    return overwrite_table(initial_state, out_dir, "page_setup")


def breakpoint_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each page view to every style range of its site that contains its viewport width."""
    matched_views = ranges.join_matching_ranges(
        read_views(spark, data_dir, "site_id", "width"),
        _read_site_ranges(spark, data_dir, "style"),
    )
    return matched_views.select("view_id", "bp_name", "site_id", "width")


def breakpoint_query_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and min/max width of matching views for each style range and query operator."""
    queries = fan_out(
        _read_site_ranges(spark, data_dir, "style"), "op", OPERATORS
    ).select(
        "site_id",
        "bp_name",
        "op",
        matching_intervals(F.col("op"), F.col("lo"), F.col("hi")).alias("intervals"),
    )
    return range_sweeps.count_views_in_intervals(
        queries, read_views(spark, data_dir, "site_id", "width")
    ).drop("site_views")


def views_matching_query(
    spark: SparkSession, data_dir: str, query: str = "<=small"
) -> DataFrame:
    """Return the page views that match a breakpoint query, resolving the style range name per site."""
    views = read_table(spark, data_dir, "page_views").select(
        "view_id", "site_id", "path", "width"
    )
    return ranges.filter_by_range_query(
        views, _read_site_ranges(spark, data_dir, "style"), query
    ).distinct()


def tiered_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page view's base font size and grid gutter from its viewport width."""
    font = tiered_value(F.col("width"), BASE_FONT_PT, FONT_TIERS)
    gutter = tiered_value(F.col("width"), BASE_GUTTER_REM, GUTTER_TIERS)
    return read_views(spark, data_dir, "width").select(
        "view_id",
        font.alias("font_pt"),
        gutter.alias("gutter_rem"),
        (gutter * font).alias("gutter_pt"),
    )


def named_condition_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match page views to style breakpoints defined by a raw media condition, such as orientation."""
    conditions = read_table(spark, data_dir, "breakpoints").where(
        F.col("origin") == "style"
    )
    matched_views = ranges.join_matching_conditions(
        read_views(spark, data_dir, "site_id", "width", "height"), conditions
    )
    return matched_views.select("view_id", "bp_name", "site_id", "media")


def breakpoint_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges in each breakpoint list that are unbounded, inverted, overlapping or preceded by a gap."""
    return range_sweeps.audit_ranges(read_table(spark, data_dir, "breakpoints"))


def breakpoint_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each site's views whose matching script and style ranges differ."""
    width_counts = (
        read_views(spark, data_dir, "site_id", "width")
        .dropna(subset="width")
        .groupBy("site_id", "width")
        .count()
    )
    for origin in ("script", "style"):
        labeled = ranges.with_range_names(
            width_counts,
            _read_site_ranges(spark, data_dir, origin),
            names=F.col("width"),
        )
        width_counts = labeled.withColumn(f"{origin}_names", F.array_join("names", ","))
    return (
        width_counts.groupBy("site_id", "script_names", "style_names")
        .agg(
            F.sum("count").alias("n_views"),
            F.min("width").alias("min_width"),
            F.max("width").alias("max_width"),
        )
        .where(F.col("script_names") != F.col("style_names"))
    )


def breakpoint_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up views, visitors and load time by site and style range, counting each view once per subtotal."""
    views = read_views(spark, data_dir, "site_id", "visitor_id", "load_ms", "width")
    labeled = ranges.with_range_names(
        views, _read_site_ranges(spark, data_dir, "style"), names=F.col("width")
    )
    # Totals use one extra row per view with a null bp_name, so views matching several ranges are not double counted.
    exploded = labeled.withColumn(
        "bp_name",
        F.explode(F.concat(ranges.or_no_range(F.col("names")), F.array(F.lit(None)))),
    )
    has_site = F.col("site_id").isNotNull()
    has_range = F.col("bp_name").isNotNull()
    level = (
        F.when(has_site & has_range, "site_breakpoint")
        .when(has_site, "site")
        .when(has_range, "breakpoint")
    )
    totals = exploded.groupingSets(
        [["site_id", "bp_name"], ["bp_name"]], "site_id", "bp_name"
    ).agg(
        F.count("*").alias("n_views"),
        F.count_distinct("visitor_id").alias("n_visitors"),
        F.avg("load_ms").alias("avg_load_ms"),
    )
    return totals.select(level.otherwise("all").alias("level"), "*")


def breakpoint_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the window resize events that change a page's set of active script ranges."""
    views = read_views(spark, data_dir, "site_id", "width")
    events = read_table(spark, data_dir, "ui_events")
    return visits.detect_range_transitions(
        views, events, _read_site_ranges(spark, data_dir, "script")
    )


def approx_breakpoint_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per style range across all sites."""
    views = read_table(spark, data_dir, "page_views").where(
        F.col("visitor_id").isNotNull()
    )
    estimate = F.hll_sketch_estimate(statistics.distinct_sketch("visitor_id"))
    matched_views = ranges.join_matching_ranges(
        views, _read_site_ranges(spark, data_dir, "style")
    )
    return matched_views.groupBy("bp_name").agg(estimate.alias("n_visitors"))


def approx_viewport_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate viewport width percentiles per site to guide breakpoint placement."""
    views = read_views(spark, data_dir, "site_id", "width").where(F.col("width") > 0)
    quantiles = statistics.approx_percentiles(
        views, "site_id", "width", VIEWPORT_PERCENTILES
    )
    return quantiles.select(
        "site_id", "percentile", F.col("n").alias("n_views"), "width"
    )


def learned_breakpoints(
    spark: SparkSession, data_dir: str, n_ranges: int = 7
) -> DataFrame:
    """Derive breakpoint ranges by clustering observed viewport widths."""
    views = read_views(spark, data_dir, "width").where(F.col("width") > 0)
    return cluster_ranges(views, "width", n_ranges).withColumnRenamed("n", "n_views")


def _read_site_ranges(spark: SparkSession, data_dir: str, origin: str) -> DataFrame:
    return ranges.get_site_ranges(read_table(spark, data_dir, "breakpoints"), origin)
