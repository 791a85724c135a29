"""Match page views to their site's breakpoints.

Each site has its own breakpoints, so the table grows with the data and is joined by site, not broadcast by default.
Sites usually have only a few ranges, and each is evaluated against every view. Range counts are checked first: if
any site has many, a bucketed range join compares each view only with the ranges near its width.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteloom.functions.ranges import (
    closed_bounds,
    range_contains,
    in_intervals,
    parse_media_limits,
    matching_intervals,
    clamp_width,
    query_name,
    query_operator,
    normalize_media_query,
    within_limits,
)
from siteloom.operators.joins import skew_join
from siteloom.operators.variants import fan_out
from siteloom.session import get_max_listed_ranges

NO_RANGE = "(none)"

_BAND_SIZES = [16**power for power in range(9)]


def is_range(entry: Column | DataFrame) -> Column:
    """Return whether a breakpoint has at least one bound and no raw media query."""
    return entry["raw_query"].isNull() & (
        entry["lo"].isNotNull() | entry["hi"].isNotNull()
    )


def get_site_ranges(breakpoints: DataFrame, origin: str) -> DataFrame:
    """Return each site's ranges (site_id, bp_name, lo, hi) for the 'style' or 'script' origin."""
    ranges = breakpoints.where((F.col("origin") == origin) & is_range(breakpoints))
    return ranges.select("site_id", "bp_name", "lo", "hi")


def join_matching_ranges(views: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return one row per view and range (``bp_name``) containing its width: several for overlaps, none for gaps."""
    return _filter_width_in_range(_join_candidate_ranges(views, ranges))


def filter_by_range_query(
    views: DataFrame, ranges: DataFrame, query: str, step: float = 1.0
) -> DataFrame:
    """Keep views whose width matches a query such as '<=small'. Sites without the named range return no rows."""
    intervals = matching_intervals(
        query_operator(F.lit(query)), F.col("lo"), F.col("hi"), step
    )
    site_intervals = ranges.where(F.col("bp_name") == query_name(F.lit(query))).select(
        "site_id", intervals.alias("_intervals")
    )
    joined = skew_join(views, site_intervals, ["site_id"])
    return joined.where(in_intervals(F.col("_intervals"), F.col("width"))).drop(
        "_intervals"
    )


def join_matching_conditions(views: DataFrame, breakpoints: DataFrame) -> DataFrame:
    """Return one row per view and matching raw media query of its site, with the query's ``bp_name`` and ``media``."""
    media = normalize_media_query(F.col("raw_query"))
    conditions = (
        breakpoints.dropna(subset="raw_query")
        .select(
            "site_id",
            "bp_name",
            media.alias("media"),
            parse_media_limits(media).alias("_limits"),
        )
        .dropna(subset="_limits")
        .select("*", "_limits.lo", "_limits.hi")
    )
    is_match = within_limits(F.col("_limits"), F.col("width"), F.col("height"))
    return (
        _join_candidate_ranges(views, conditions)
        .where(is_match)
        .drop("_limits", "lo", "hi")
    )


def with_range_names(rows: DataFrame, ranges: DataFrame, **widths: Column) -> DataFrame:
    """Add one column per width with the sorted names of the site's ranges that contain it. All rows are preserved."""
    lookup_names = (
        _lookup_names_by_band
        if _exceeds_range_list_limit(ranges)
        else _lookup_names_by_list
    )
    return lookup_names(rows, ranges, widths).withColumns(
        {name: F.coalesce(name, F.array()) for name in widths}
    )


def or_no_range(names: Column) -> Column:
    """Return ``names`` if non-empty, otherwise the ``NO_RANGE`` placeholder that reports use for unmatched views."""
    return F.when(F.size(names) > 0, names).otherwise(F.array(F.lit(NO_RANGE)))


def _exceeds_range_list_limit(ranges: DataFrame) -> bool:
    return (
        not ranges.groupBy("site_id")
        .count()
        .where(F.col("count") > get_max_listed_ranges(ranges.sparkSession))
        .isEmpty()
    )


def _join_candidate_ranges(views: DataFrame, ranges: DataFrame) -> DataFrame:
    """Join each view to the ranges of its site that may contain its width."""
    return (
        _join_by_band(views, ranges)
        if _exceeds_range_list_limit(ranges)
        else skew_join(views, ranges, ["site_id"])
    )


def _filter_width_in_range(candidates: DataFrame) -> DataFrame:
    return candidates.where(
        range_contains(F.col("lo"), F.col("hi"), F.col("width"))
    ).drop("lo", "hi")


def _lookup_names_by_list(
    rows: DataFrame, ranges: DataFrame, widths: dict[str, Column]
) -> DataFrame:
    """Join each row to a small array of its site's ranges, which avoids re-aggregating the rows."""
    ranges_by_site = ranges.groupBy("site_id").agg(
        F.sort_array(F.collect_list(F.struct("bp_name", "lo", "hi"))).alias("_list")
    )

    def get_matching_names(width: Column) -> Column:
        return F.filter(
            "_list", lambda entry: range_contains(entry["lo"], entry["hi"], width)
        )["bp_name"]

    joined = skew_join(rows, ranges_by_site, ["site_id"], "left")
    return joined.withColumns(
        {name: get_matching_names(width) for name, width in widths.items()}
    ).drop("_list")


def _lookup_names_by_band(
    rows: DataFrame, ranges: DataFrame, widths: dict[str, Column]
) -> DataFrame:
    """Look up range names once per distinct site and width, then join them back to the rows."""
    result = rows.drop(*widths)
    for name, width in widths.items():
        matches = _filter_width_in_range(
            _join_by_band(
                rows.select("site_id", width.alias("width")).distinct(), ranges
            )
        )
        names_by_width = matches.groupBy("site_id", F.col("width").alias("_width")).agg(
            F.sort_array(F.collect_list("bp_name")).alias(name)
        )
        result = skew_join(
            result.withColumn("_width", width),
            names_by_width,
            ["site_id", "_width"],
            "left",
        ).drop("_width")
    return result


def _join_by_band(views: DataFrame, ranges: DataFrame) -> DataFrame:
    """Join views to candidate ranges with an equi-join on width buckets (bands) sized in powers of 16.

    Each range uses the largest band size it exceeds and is exploded into the bands it overlaps, at most 17.
    Each view is exploded into one band per size.
    """

    def get_band_index(px: Column) -> Column:
        return F.floor(px / F.col("_size"))

    lo, hi = closed_bounds(F.col("lo"), F.col("hi"))
    band_size = F.pow(16, F.length(F.hex(F.abs(hi - lo))) - 1).cast("bigint")
    banded_ranges = ranges.withColumn("_size", band_size).withColumn(
        "_band", F.explode(F.sequence(get_band_index(lo), get_band_index(hi)))
    )
    banded_views = fan_out(views, "_size", _BAND_SIZES).withColumn(
        "_band", get_band_index(clamp_width(F.col("width")))
    )
    return skew_join(banded_views, banded_ranges, ["site_id", "_size", "_band"]).drop(
        "_size", "_band"
    )
