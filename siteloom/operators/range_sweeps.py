"""Breakpoint reports computed with a single sweep-line pass over range endpoints sorted by width.

This avoids a per-site cross join of ranges with views or with other ranges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteloom.functions.ranges import closed_bounds
from siteloom.operators.joins import skew_join
from siteloom.operators.sequences import (
    Sequences,
    running_max,
    latest,
    remaining_sum,
    total,
    next_non_null,
)
from siteloom.sources.scratch import materialize


def count_views_in_intervals(queries: DataFrame, views: DataFrame) -> DataFrame:
    """For each row of ``queries``, count the site's views whose width falls within its ``intervals``.

    Replaces ``intervals`` with n_views, min_width, max_width and site_views (all views with a non-null width). To
    avoid a range join, interval endpoints are sorted together with the site's width histogram, and each count is
    the difference between two running totals.
    """
    query = F.struct(
        *[name for name in queries.columns if name not in ("site_id", "intervals")]
    )
    is_low = F.col("side") < 0
    is_high = F.col("side") > 0
    bounds = (
        queries.select(
            "site_id",
            query.alias("ask"),
            F.inline_outer(F.coalesce("intervals", F.array())),
        )
        .withColumn("side", F.explode(F.array(F.lit(-1), F.lit(1))))
        .withColumn("at", F.when(is_low, F.col("low")).otherwise(F.col("high")))
    )
    histogram = (
        views.dropna(subset="width")
        .groupBy("site_id", "width")
        .agg(F.count("*").alias("n"))
        .withColumns({"at": F.col("width"), "side": F.lit(0)})
    )
    points = materialize(
        bounds.unionByName(histogram, allowMissingColumns=True).withColumn(
            "tie", F.xxhash64("ask")
        )
    )
    running_stats = Sequences.of(points, ["site_id"], ["at", "side", "tie"]).running(
        passed=total(F.col("n")),
        to_come=remaining_sum(F.col("n")),
        below=latest(F.col("width")),
        above=next_non_null(F.col("width")),
    )
    view_counts = (
        running_stats.rows.where(is_low | is_high)
        .groupBy("site_id", "ask")
        .agg(
            F.sum(F.col("side") * F.col("passed")).alias("n_views"),
            F.min(
                F.when(is_low & (F.col("above") <= F.col("high")), F.col("above"))
            ).alias("min_width"),
            F.max(
                F.when(is_high & (F.col("below") >= F.col("low")), F.col("below"))
            ).alias("max_width"),
            F.max(F.col("passed") + F.col("to_come")).alias("site_views"),
        )
    )
    return view_counts.select(
        "site_id", "ask.*", "n_views", "min_width", "max_width", "site_views"
    )


def audit_ranges(breakpoints: DataFrame) -> DataFrame:
    """Return each range-based breakpoint's ``status``, ``overlapping`` ranges and ``gap_below``, per site and origin."""
    keys = ["site_id", "origin"]
    lo, hi = F.col("lo"), F.col("hi")
    status = (
        F.when(lo.isNull() & hi.isNull(), "unbounded")
        .when(lo > hi, "inverted")
        .otherwise("valid")
    )
    ranges = breakpoints.where(F.col("raw_query").isNull()).withColumn("status", status)
    ranked = materialize(_sweep_ranges(ranges.where(F.col("status") == "valid"), keys))

    # Pair each range only with the ranges that start within it, so every generated pair is a true overlap.
    overlap_pairs = ranked.where(F.col("last_rank") > F.col("rank")).select(
        *keys,
        F.col("bp_name").alias("earlier"),
        F.explode(F.sequence(F.col("rank") + 1, "last_rank")).alias("rank"),
    )
    symmetric_pairs = F.stack(
        F.lit(2), "bp_name", "earlier", "earlier", "bp_name"
    ).alias("bp_name", "other")
    overlaps = (
        skew_join(
            overlap_pairs, ranked.select(*keys, "rank", "bp_name"), [*keys, "rank"]
        )
        .select(*keys, symmetric_pairs)
        .groupBy(*keys, "bp_name")
        .agg(F.sort_array(F.collect_list("other")).alias("overlapping"))
    )
    valid = ranked.join(overlaps, [*keys, "bp_name"], "left").select(
        *keys,
        "bp_name",
        F.lit("valid").alias("status"),
        F.coalesce("overlapping", F.array()).alias("overlapping"),
        "gap_below",
    )
    invalid = ranges.where(F.col("status") != "valid").select(
        *keys, "bp_name", "status"
    )
    return valid.unionByName(invalid, allowMissingColumns=True)


def _sweep_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Compute each range's ``rank`` by start, the ``last_rank`` that starts within it, and its ``gap_below``."""
    is_before, is_start, is_end = (F.col("phase") == phase for phase in range(3))
    start, end = closed_bounds(F.col("lo"), F.col("hi"))
    points = ranges.select(
        *keys,
        "bp_name",
        "lo",
        "hi",
        F.posexplode(F.array(start, start, end)).alias("phase", "at"),
    )
    running_stats = Sequences.of(points, keys, ["at", "phase", "bp_name"]).running(
        started=total(is_start), covered_to=running_max(F.when(is_start, end))
    )
    gap = F.col("at") - 1 - F.col("covered_to")
    return running_stats.rows.groupBy(*keys, "bp_name").agg(
        F.max(F.when(is_start, F.col("started"))).alias("rank"),
        F.max(F.when(is_end, F.col("started"))).alias("last_rank"),
        F.max(F.when(is_before, F.when(gap < 0, 0).otherwise(gap))).alias("gap_below"),
    )
