"""Column expressions for classifying browser events. The predicates read columns of the ``ui_events`` table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from siteloom.functions.times import millis_to_interval
from siteloom.functions.urls import opens_in_viewer

EVENT_KINDS = (
    "click",
    "keypress",
    "keydown",
    "load",
    "mousemove",
    "resize",
    "touchstart",
    "touchmove",
    "touchend",
)
EVENT_ORDER = ("ts", "event_id")
ESCAPE_KEY = 27

# The theme's timer durations, in milliseconds.
PRELOAD_MS = 100
LOCK_MS = 600
HIDE_MS = 125
REVEAL_MS = 275
REDIRECT_MS = 10

# Swipe thresholds in pixels (both exclusive): minimum distance towards the panel's side and maximum cross-axis drift.
SWIPE_MIN_DISTANCE = 50
SWIPE_MAX_DRIFT = 20
PANEL_SIDES = ("left", "right", "top", "bottom")


def is_event(kind: str, *areas: str) -> Column:
    """Match events of the given kind in any of the given areas."""
    return (F.col("kind") == kind) & F.col("area").isin(*areas)


def is_escape(kind: str) -> Column:
    """Match Escape key events of the given kind."""
    return (F.col("kind") == kind) & (F.col("key_code") == ESCAPE_KEY)


def is_menu_click() -> Column:
    """Match link clicks in the navigation bar or the slide-in panel."""
    return is_event("click", "nav_link", "panel_link")


def is_link_click() -> Column:
    """Match clicks on menu or gallery links."""
    return is_event("click", "nav_link", "panel_link", "gallery_link")


def is_image_request() -> Column:
    """Match clicks on gallery links that open in the image viewer."""
    return is_event("click", "gallery_link") & opens_in_viewer(F.col("href"))


def is_image_load() -> Column:
    """Match load events for the viewer's image."""
    return is_event("load", "modal")


def is_viewer_escape() -> Column:
    """Match Escape keypresses inside the image viewer."""
    return is_escape("keypress") & (F.col("area") == "modal")


def is_viewer_close() -> Column:
    """Match requests to close the image viewer."""
    return is_event("click", "modal") | is_viewer_escape()


def is_panel_toggle() -> Column:
    """Match clicks on the panel's toggle button."""
    return is_event("click", "toggle")


def is_body_tap() -> Column:
    """Match clicks or taps outside the panel, which dismiss it."""
    return is_event("click", "body") | is_event("touchend", "body")


def is_panel_touch() -> Column:
    """Match touchstart and touchmove events on the panel."""
    return is_event("touchstart", "panel") | is_event("touchmove", "panel")


def displacement_towards(side: Column, dx: Column, dy: Column) -> Column:
    """Return the displacement towards ``side``, or null for an unknown side. Deltas are start minus current position."""
    return (
        F.when(side == "left", dx)
        .when(side == "right", -dx)
        .when(side == "top", dy)
        .when(side == "bottom", -dy)
    )


def cross_axis_drift(side: Column, dx: Column, dy: Column) -> Column:
    """Return the absolute displacement perpendicular to the direction of ``side``."""
    return F.abs(F.when(side.isin("left", "right"), dy).otherwise(dx))


def is_swipe(
    side: Column,
    dx: Column,
    dy: Column,
    min_distance: Column | int = SWIPE_MIN_DISTANCE,
    max_drift: Column | int = SWIPE_MAX_DRIFT,
) -> Column:
    """Check whether a touch move is a swipe that closes a panel on ``side``. Both thresholds are exclusive."""
    return (displacement_towards(side, dx, dy) > min_distance) & (
        cross_axis_drift(side, dx, dy) < max_drift
    )


def ready_at(started_at: Column, load_ms: Column) -> Column:
    """Return the timestamp at which a page's preload phase ends, or null if it never finished loading."""
    return started_at + millis_to_interval(load_ms.cast("bigint") + PRELOAD_MS)
