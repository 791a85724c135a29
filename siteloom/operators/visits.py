"""Page view operators: initial state, viewport changes, sessionization and conversion attribution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteloom.functions.events import EVENT_ORDER, is_menu_click, ready_at
from siteloom.functions.times import millis_to_interval
from siteloom.operators.joins import skew_join
from siteloom.operators.ranges import with_range_names
from siteloom.operators.sequences import Sequences, latest, place, next_non_null
from siteloom.sources.scratch import materialize

VISIT_GAP_MS = 30 * 60 * 1000


def page_setup(views: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compute each view's initial state: client flags, preload end time and ``active`` ranges."""
    return with_range_names(views, ranges, active=F.col("width")).select(
        "view_id",
        "site_id",
        F.col("browser").eqNullSafe("ie").alias("is_ie"),
        F.col("mobile").eqNullSafe(True).alias("is_mobile"),
        _needs_fallback().alias("image_fallback"),
        ready_at(F.col("started_at"), F.col("load_ms")).alias("ready_at"),
        "active",
    )


def compute_fallback_traffic(views: DataFrame, images: DataFrame) -> DataFrame:
    """Count views per site and browser where the page's ``images`` (site_id, path) fell back to CSS backgrounds."""
    page_key = ["site_id", "path"]
    view_counts = views.groupBy(*page_key, "browser").agg(
        F.count("*").alias("n"), F.count_if(_needs_fallback()).alias("n_old")
    )
    image_counts = images.groupBy(*page_key).agg(F.count("*").alias("n_images"))
    return (
        skew_join(view_counts, image_counts, page_key, "left")
        .fillna({"n_images": 0})
        .groupBy("site_id", "browser")
        .agg(
            F.sum("n").alias("n_views"),
            F.sum(F.when(F.col("n_images") > 0, F.col("n_old")).otherwise(0)).alias(
                "n_fallback_views"
            ),
            F.sum(F.col("n_old") * F.col("n_images")).alias("n_fallback_images"),
        )
    )


def detect_range_transitions(
    views: DataFrame, events: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Return resize events that change a known view's active width ranges, with the range names before and after."""
    resizes = events.where((F.col("kind") == "resize") & F.col("x").isNotNull()).select(
        "view_id", *EVENT_ORDER, "x"
    )
    lagged = Sequences.of_log(resizes, ["view_id"], EVENT_ORDER).running(
        before=latest(F.col("x"), inclusive=False)
    )
    with_ranges = with_range_names(
        skew_join(lagged.rows, views, ["view_id"]),
        ranges,
        from_names=F.coalesce("before", "width"),
        to_names=F.col("x"),
    )
    range_cols = [
        F.array_join(name, ",").alias(name) for name in ("from_names", "to_names")
    ]
    return with_ranges.select("event_id", "view_id", "ts", *range_cols).where(
        F.col("from_names") != F.col("to_names")
    )


def count_menu_clicks(events: DataFrame, *keys: str) -> DataFrame:
    """Count distinct navigation link clicks as ``n_clicks``, grouped by view and any additional ``keys``."""
    clicks = (
        events.where(is_menu_click()).select("event_id", "view_id", *keys).distinct()
    )
    return clicks.groupBy("view_id", *keys).agg(F.count("*").alias("n_clicks"))


def sessionize_views(
    view_log: DataFrame, events: DataFrame, gap_ms: int = VISIT_GAP_MS
) -> DataFrame:
    """Aggregate each visitor's views on a site into visits, splitting on inactivity gaps longer than ``gap_ms``.

    Each anonymous view counts as a separate visit.
    """
    visitor_key = ["site_id", "visitor_id"]
    order_cols = ["started_at", "view_id"]
    has_visitor = F.col("visitor_id").isNotNull()
    views = view_log.select(*visitor_key, *order_cols, "path")
    is_same_visit = F.col("started_at") <= F.col("previous_at") + millis_to_interval(
        gap_ms
    )
    identified = (
        Sequences.of_log(views.where(has_visitor), visitor_key, order_cols)
        .running(previous_at=latest(F.col("started_at"), inclusive=False))
        .running(
            first_view_id=latest(
                F.when(~is_same_visit.eqNullSafe(True), F.col("view_id"))
            )
        )
        .rows.drop("previous_at")
    )
    anonymous = (
        views.where(~has_visitor)
        .distinct()
        .withColumn("first_view_id", F.col("view_id"))
    )
    sortable_view = F.struct(*order_cols, "path")
    return (
        identified.unionByName(anonymous)
        .join(count_menu_clicks(events), "view_id", "left")
        .groupBy("first_view_id", *visitor_key)
        .agg(
            F.min("started_at").alias("first_at"),
            F.max("started_at").alias("last_at"),
            F.min(sortable_view)["path"].alias("entry_path"),
            F.max(sortable_view)["path"].alias("exit_path"),
            F.count("*").alias("n_views"),
            F.zeroifnull(F.sum("n_clicks")).alias("n_nav_clicks"),
        )
    )


def attribute_conversions(view_log: DataFrame, fields: DataFrame) -> DataFrame:
    """Compute touch counts and linear attribution credit for form submissions, per site and path.

    A view with a submit is a conversion. Its touches are that view and the visitor's earlier views on the site since
    their last conversion there; each gets an equal share of ``credit``. Anonymous views are attributed individually.
    """
    visitor_key = ["site_id", "visitor_id"]
    order_cols = ["started_at", "view_id"]
    has_visitor = F.col("visitor_id").isNotNull()
    is_conversion = F.col("converts")
    submits = (
        fields.where(F.col("form_event") == "submit")
        .select("view_id", F.lit(True).alias("converts"))
        .distinct()
    )
    views = materialize(
        skew_join(
            view_log.select(*visitor_key, *order_cols, "path"),
            submits,
            ["view_id"],
            "left",
        )
    )
    conversion_pos = F.when(is_conversion, F.col("place"))
    journeys = (
        Sequences.of_log(views.where(has_visitor), visitor_key, order_cols)
        .running(place=place())
        .running(
            start=latest(conversion_pos + 1, inclusive=False),
            next_conversion=next_non_null(conversion_pos),
        )
    )
    start_pos = F.zeroifnull("start")
    journey_cols = {
        "n": F.coalesce(conversion_pos, "next_conversion") - start_pos + 1,
        "is_first": F.col("place") == start_pos,
    }
    anonymous = (
        views.where(~has_visitor & is_conversion)
        .distinct()
        .withColumns({"n": F.lit(1), "is_first": F.lit(True)})
    )
    touches = (
        journeys.rows.withColumns(journey_cols)
        .dropna(subset="n")
        .select(*anonymous.columns)
        .union(anonymous)
    )
    return touches.groupBy("site_id", "path").agg(
        F.count("*").alias("n_touches"),
        F.count_if("is_first").alias("n_first"),
        F.count_if(is_conversion).alias("n_last"),
        F.sum(1 / F.col("n")).alias("credit"),
    )


def _needs_fallback() -> Column:
    return ~F.col("object_fit").eqNullSafe(True)
