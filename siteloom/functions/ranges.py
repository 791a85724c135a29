"""Column expressions for named viewport ranges, breakpoint queries (such as '<=small') and media queries.

A range has inclusive integer pixel bounds ``lo`` and ``hi``; null means unbounded. The strict operators offset a
bound by one pixel, so a fractional width may match neither '<=' nor '>' for the same range.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from siteloom.functions.collections import evaluate_once
from siteloom.functions.text import join_text

# Query operators, longest first; '' matches the range itself.
OPERATORS = (">=", "<=", ">", "<", "!", "")
TYPICAL_WIDTHS = (400, 700, 1000, 1500, 2000)
# Sentinel for an unbounded endpoint where an integer is required; larger than any valid range bound.
UNBOUNDED_WIDTH = 2**32

_OPERATOR = f"^(?:{'|'.join(OPERATORS)})"
_PORTRAIT = "(orientation: portrait)"
_LANDSCAPE = "(orientation: landscape)"
_SIZE_TERM = r"^\((?:min|max)-(?:width|height): [0-9]+px\)\z"


def query_operator(query: Column) -> Column:
    """Extract a query's leading operator, or '' if there is none."""
    return F.regexp_extract(query, _OPERATOR, 0)


def query_name(query: Column) -> Column:
    """Extract the breakpoint name from a query."""
    return F.regexp_replace(query, _OPERATOR, "")


def range_contains(lo: Column, hi: Column, width: Column) -> Column:
    """Check whether the range contains the width; never true for a null width."""
    return width.between(F.coalesce(lo, width), F.coalesce(hi, width))


def closed_bounds(lo: Column, hi: Column) -> tuple[Column, Column]:
    """Return a range's bounds as integers, using sentinels for unbounded endpoints."""
    return clamp_width(F.coalesce(lo, F.lit(-UNBOUNDED_WIDTH))), clamp_width(hi)


def clamp_width(width: Column) -> Column:
    """Clamp a width to +/-``UNBOUNDED_WIDTH`` and round it down. Null maps to the upper bound."""
    return F.floor(
        F.greatest(F.lit(-UNBOUNDED_WIDTH), F.least(width, F.lit(UNBOUNDED_WIDTH)))
    )


def _interval(low: Column | float, high: Column | float) -> Column:
    return F.struct(
        F.lit(low).cast("double").alias("low"), F.lit(high).cast("double").alias("high")
    )


def matching_intervals(
    operator: Column, lo: Column, hi: Column, step: float = 1.0
) -> Column:
    """Return the widths matching a query as an array of disjoint closed intervals (low, high).

    This is the single source of truth for the six operators' semantics; filters, counts and the cascade derive from it.
    """
    low = F.coalesce(lo.cast("double"), F.lit(-math.inf))
    high = F.coalesce(hi.cast("double"), F.lit(math.inf))
    below = _interval(-math.inf, lo.cast("double") - step)
    above = _interval(hi.cast("double") + step, math.inf)
    intervals = (
        F.when(operator == ">=", F.array(_interval(low, math.inf)))
        .when(operator == "<=", F.array(_interval(-math.inf, high)))
        .when(operator == ">", F.array(above))
        .when(operator == "<", F.array(below))
        .when(operator == "", F.array(_interval(low, high)))
        .when(high + step <= low - step, F.array(_interval(-math.inf, math.inf)))
        .otherwise(F.array(below, above))
    )
    return _drop_empty_intervals(intervals)


def intersect_all(interval_lists: Column) -> Column:
    """Intersect several interval lists. Return all widths if there are no lists, or null if any list is null."""

    def intersect_pair(left: Column, right: Column) -> Column:
        return _interval(
            F.greatest(left["low"], right["low"]), F.least(left["high"], right["high"])
        )

    def intersect_lists(acc: Column, intervals: Column) -> Column:
        overlaps = F.transform(
            acc,
            lambda left: F.transform(
                intervals, lambda right: intersect_pair(left, right)
            ),
        )
        return F.when(intervals.isNotNull(), _drop_empty_intervals(F.flatten(overlaps)))

    return F.aggregate(
        interval_lists, F.array(_interval(-math.inf, math.inf)), intersect_lists
    )


def _drop_empty_intervals(intervals: Column) -> Column:
    return F.filter(intervals, lambda interval: interval["low"] <= interval["high"])


def in_intervals(intervals: Column, width: Column) -> Column:
    """Check whether any interval contains the width."""
    return F.exists(
        intervals, lambda interval: width.between(interval["low"], interval["high"])
    )


def tiered_value(
    width: Column, default: Column | float, tiers: Sequence[tuple[int, Column | float]]
) -> Column:
    """Return the last non-null value among the (limit, value) tiers with ``width <= limit``, or ``default``."""
    return F.coalesce(
        *[F.when(width <= limit, value) for limit, value in reversed(tiers)],
        F.lit(default),
    )


def normalize_media_query(raw_query: Column) -> Column:
    """Expand a raw condition into a full media query, defaulting the media type to 'screen'."""
    return F.when(
        raw_query.startswith("("), join_text("screen and ", raw_query)
    ).otherwise(raw_query)


def build_media_query(
    operator: Column, lo: Column, hi: Column, raw_query: Column
) -> Column:
    """Build the media query for a breakpoint query; null if the breakpoint has neither bounds nor a raw query."""

    def min_width_clause(bound: Column) -> Column:
        return join_text(" and (min-width: ", bound, "px)")

    def max_width_clause(bound: Column) -> Column:
        return join_text(" and (max-width: ", bound, "px)")

    def build_screen_query(*clauses: Column) -> Column:
        return F.concat_ws("", F.lit("screen"), *clauses)

    below = join_text("screen", max_width_clause(lo.cast("bigint") - 1))
    above = join_text("screen", min_width_clause(hi.cast("bigint") + 1))
    always_false = build_screen_query(max_width_clause(F.lit(-1)))
    range_query = (
        F.when(operator == ">=", build_screen_query(min_width_clause(lo)))
        .when(operator == "<=", build_screen_query(max_width_clause(hi)))
        .when(operator == ">", F.coalesce(above, always_false))
        .when(operator == "<", F.coalesce(below, always_false))
        .when(operator == "!", F.concat_ws(", ", below, above))
        .otherwise(build_screen_query(min_width_clause(lo), max_width_clause(hi)))
    )
    return F.coalesce(
        normalize_media_query(raw_query),
        F.when(F.coalesce(lo, hi).isNotNull(), range_query),
    )


def parse_media_limits(media_query: Column) -> Column:
    """Parse a media query's ' and ' terms into viewport limits; null if any term depends on data that is not logged.

    Returns a struct with the width bounds ``lo`` and ``hi``, ``min_height`` and ``max_height`` (each null if
    unbounded), and ``portrait`` and ``landscape`` flags for the required orientation.
    """
    terms = F.split(media_query, " and ")

    def extract_sizes(feature: str) -> Column:
        return F.regexp_extract_all(
            media_query, F.lit(rf"\({feature}: ([0-9]+)px\)"), 1
        ).cast("array<double>")

    limits = F.struct(
        F.array_max(extract_sizes("min-width")).alias("lo"),
        F.array_min(extract_sizes("max-width")).alias("hi"),
        F.array_max(extract_sizes("min-height")).alias("min_height"),
        F.array_min(extract_sizes("max-height")).alias("max_height"),
        F.array_contains(terms, _PORTRAIT).alias("portrait"),
        F.array_contains(terms, _LANDSCAPE).alias("landscape"),
    )
    is_supported = F.forall(
        terms,
        lambda term: term.isin("screen", "all", _PORTRAIT, _LANDSCAPE)
        | term.rlike(_SIZE_TERM),
    )
    return F.when(is_supported, limits)


def media_intervals(media_query: Column) -> Column:
    """Return the screen width intervals matching a media query, or null if it depends on anything but width."""

    def to_intervals(limits: Column) -> Column:
        no_height_limit = F.coalesce(
            limits["min_height"], limits["max_height"]
        ).isNull()
        is_width_only = no_height_limit & ~limits["portrait"] & ~limits["landscape"]
        return F.when(
            is_width_only, matching_intervals(F.lit(""), limits["lo"], limits["hi"])
        )

    return evaluate_once(parse_media_limits(media_query), to_intervals)


def within_limits(limits: Column, width: Column, height: Column) -> Column:
    """Check a viewport against limits from ``parse_media_limits``; never true if a required dimension is null."""

    def within_bounds(size: Column, min_size: Column, max_size: Column) -> Column:
        return (min_size.isNull() & max_size.isNull()) | range_contains(
            min_size, max_size, size
        )

    return (
        within_bounds(width, limits["lo"], limits["hi"])
        & within_bounds(height, limits["min_height"], limits["max_height"])
        & (~limits["portrait"] | (height >= width))
        & (~limits["landscape"] | (width > height))
    )
