"""Touch gestures on the slide-in panel. A gesture is a touchstart and all moves until the view's next touchstart."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteloom.functions.events import EVENT_ORDER, PANEL_SIDES, is_panel_touch, is_swipe
from siteloom.operators.joins import skew_join
from siteloom.operators.sequences import Sequences, latest

TOUCH_COLUMNS = ("site_id", "view_id", *EVENT_ORDER, "kind", "x", "y")


def filter_panel_touches(events: DataFrame) -> DataFrame:
    """Return the touchstart and touchmove events on the panel."""
    return events.where(is_panel_touch()).select(*TOUCH_COLUMNS)


def is_move() -> Column:
    """Return whether the event is a touchmove."""
    return F.col("kind") == "touchmove"


def trace_gestures(touches: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Add the gesture's ``start`` to each touch and, for moves, ``dx`` and ``dy`` (start minus current position).

    Moves before a view's first touchstart belong to no gesture and are dropped.
    """
    start = F.when(~is_move(), F.struct(*touches.drop("view_id", "kind").columns))
    with_start = Sequences.of_log(touches, ["view_id"], EVENT_ORDER, like).running(
        start=latest(start)
    )
    offsets = {
        f"d{axis}": F.when(is_move(), F.col("start")[axis] - F.col(axis))
        for axis in "xy"
    }
    return with_start.rows.where(F.col("start").isNotNull()).withColumns(offsets)


def classify_gestures(touches: DataFrame, sites: DataFrame) -> DataFrame:
    """Return one row per gesture with ``start``, site settings, ``n_moves`` and two (ts, event_id, dx, dy) structs.

    ``first_move`` is the first move and ``swipe`` is the first panel-closing swipe; each is null if there is none.
    """
    # Join first so that tracing and aggregation share one shuffle on view_id.
    with_settings = skew_join(
        touches,
        sites.select("site_id", "panel.side", "panel.hide_on_swipe"),
        ["site_id"],
        "left",
    )
    move = F.struct(*EVENT_ORDER, "dx", "dy")
    return (
        trace_gestures(with_settings, like=touches)
        .groupBy("view_id", "start")
        .agg(
            F.count_if(is_move()).alias("n_moves"),
            F.min(F.when(is_move(), move)).alias("first_move"),
            F.min(
                F.when(is_swipe(F.col("start.side"), F.col("dx"), F.col("dy")), move)
            ).alias("swipe"),
        )
        .select("*", "start.side", "start.hide_on_swipe")
    )


def sweep_thresholds(
    touches: DataFrame, distances: Sequence[int], drifts: Sequence[int]
) -> DataFrame:
    """Return the count and share of swipe gestures for each side, ``delta`` (distance) and ``boundary`` (drift).

    Each combination is aggregated into one flag per gesture, so moves are scanned once with no row explosion.
    """
    settings = {
        f"setting_{n}": setting
        for n, setting in enumerate(product(PANEL_SIDES, distances, drifts))
    }
    dx, dy = F.col("dx"), F.col("dy")
    swipe_flags = [
        F.bool_or(is_swipe(F.lit(side), dx, dy, distance, drift)).alias(name)
        for name, (side, distance, drift) in settings.items()
    ]
    totals = (
        trace_gestures(touches)
        .groupBy("view_id", "start.event_id")
        .agg(*swipe_flags)
        .agg(
            F.count("*").alias("n_gestures"),
            *[F.count_if(name).alias(name) for name in settings],
        )
    )
    stack_args = [
        arg
        for name, setting in settings.items()
        for arg in (*map(F.lit, setting), F.col(name))
    ]
    unpivot_expr = F.stack(F.lit(len(settings)), *stack_args).alias(
        "side", "delta", "boundary", "n_swipes"
    )
    counts = totals.select(unpivot_expr, "n_gestures")
    return counts.withColumn("share", F.try_divide("n_swipes", "n_gestures")).drop(
        "n_gestures"
    )
