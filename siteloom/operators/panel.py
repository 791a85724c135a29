"""Reconstruct each page view's slide-in panel state from browser events and site settings.

A setting is treated as disabled if it is null or the site is missing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteloom.functions.events import (
    EVENT_ORDER,
    REDIRECT_MS,
    is_body_tap,
    is_escape,
    is_event,
    is_panel_toggle,
    is_panel_touch,
    is_swipe,
    is_viewer_escape,
)
from siteloom.functions.times import millis_to_interval
from siteloom.functions.urls import is_navigable, link_disposition, is_anchor_to
from siteloom.operators.joins import as_of_join, skew_join
from siteloom.operators.sequences import (
    RunningAggregate,
    Sequences,
    next_value,
    latest,
    total,
)
from siteloom.sources.scratch import materialize


def extract_default_signals(events: DataFrame) -> DataFrame:
    """Map the events that control a panel under default settings to an ``action``: 'toggle' or 'hide'."""
    action = F.when(is_panel_toggle(), "toggle").otherwise("hide")
    return events.where(is_panel_toggle() | is_body_tap()).select(
        "view_id", *EVENT_ORDER, action.alias("action")
    )


def compute_toggle_state(signals: DataFrame) -> DataFrame:
    """Deduplicate signals and flag whether the panel is ``visible`` after each and whether its state ``changed``.

    The panel starts hidden. The 'toggle' action inverts its visibility and any other action hides it.
    """
    toggle_counts = Sequences.of_log(signals, ["view_id"], EVENT_ORDER).running(
        toggles=_toggles_before()
    )
    states = toggle_counts.running(toggles_at_hide=_toggles_at_last_hide()).rows
    return states.select(
        *signals.columns,
        _opens().alias("visible"),
        (_is_toggle() | _was_visible()).alias("changed")
    )


def panel_sessions(events: DataFrame, sites: DataFrame) -> DataFrame:
    """Return one row per panel opening, with its close event, close time and ``cause`` (null if still open).

    ``hiding_site`` is the close event's site. It is null for toggles and links to the panel, which only toggle it.
    """
    is_panel_link = is_event("click", "panel_link")
    targets_panel = is_panel_link & is_anchor_to(F.col("href"), F.col("panel.panel_id"))
    relevant = events.where(
        is_panel_toggle()
        | is_body_tap()
        | is_escape("keydown")
        | is_panel_link
        | is_panel_touch()
    )
    action = (
        F.when(is_panel_toggle(), "toggle")
        .when(is_body_tap(), "body")
        .when(_hides_on_escape(), "escape")
        .when(targets_panel | (is_panel_link & _follows_link()), "link")
        .when(is_event("touchstart", "panel"), "touch")
        .when(is_event("touchmove", "panel") & F.col("panel.hide_on_swipe"), "swipe")
    )
    hiding_site = (
        F.when(is_panel_toggle() | targets_panel, None)
        .otherwise(F.col("site_id"))
        .alias("hiding_site")
    )
    actions = _with_panel_settings(relevant, sites).select(
        "view_id",
        *EVENT_ORDER,
        action.alias("action"),
        "x",
        "y",
        "panel.side",
        hiding_site
    )
    ordered = Sequences.of_log(
        actions.dropna(subset="action"), ["view_id"], EVENT_ORDER, like=relevant
    )
    signals = _keep_first_swipes(
        ordered.running(toggles=_toggles_before(), start=_touch_start())
    )
    # The next signal after an opening always closes the panel.
    next_signal = next_value(F.struct(*EVENT_ORDER, "action", "hiding_site"))
    open_events = signals.running(
        toggles_at_hide=_toggles_at_last_hide(), closing=next_signal
    ).rows.where(_opens())
    return open_events.select(
        F.col("event_id").alias("open_event"),
        "view_id",
        F.col("ts").alias("open_ts"),
        F.col("closing.event_id").alias("close_event"),
        F.col("closing.ts").alias("close_ts"),
        F.col("closing.action").alias("cause"),
        "closing.hiding_site",
    )


def compute_resets_on_hide(
    sessions: DataFrame, sites: DataFrame, options: DataFrame, panel_forms: DataFrame
) -> DataFrame:
    """Return the resets triggered by hide events in ``panel_sessions``, for sites whose ``options`` enable them.

    A reset fires at ``reset_ts``, after the hide animation, even if the visitor has ``reopened`` the panel by then.
    If forms are reset, ``form_id`` is the view's latest entry in ``panel_forms`` (view_id, ts, form_id) at that time.
    """
    sessions = materialize(sessions)
    hide_events = sessions.withColumnRenamed("hiding_site", "site_id")
    reset_triggers = skew_join(
        hide_events, options.where("reset_scroll OR reset_forms"), ["site_id"]
    )
    resets = _with_panel_settings(reset_triggers, sites).select(
        F.col("close_event").alias("hide_event"),
        "view_id",
        "cause",
        (
            F.col("close_ts")
            + millis_to_interval(F.greatest("panel.delay_ms", F.lit(0)))
        ).alias("reset_ts"),
        F.col("reset_scroll").eqNullSafe(True).alias("scroll_reset"),
        "reset_forms",
    )
    as_of = ["reset_ts", "hide_event"]
    is_open = F.isnotnull("state") & (
        F.isnull("state.close_ts") | (F.col("state.close_ts") > F.col("reset_ts"))
    )
    joined = as_of_join(
        resets, as_of, sessions, ["open_ts", "open_event"], ["view_id"]
    ).withColumn("reopened", is_open)
    reset_form_id = F.when(F.col("reset_forms"), F.col("state.form_id")).alias(
        "form_id"
    )
    return as_of_join(
        joined.drop("state"), as_of, panel_forms, ["ts", "form_id"], ["view_id"]
    ).select(
        "hide_event",
        "view_id",
        "cause",
        "reset_ts",
        "reopened",
        "scroll_reset",
        reset_form_id,
    )


def compute_link_redirects(events: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the URL, disposition and time of the redirects that panel link clicks trigger after the hide animation."""
    clicks = events.where(is_event("click", "panel_link")).select(
        "event_id", "site_id", "view_id", "href", "link_target", "ts"
    )
    delay_ms = F.zeroifnull("panel.delay_ms").cast("bigint") + REDIRECT_MS
    return (
        _with_panel_settings(clicks.distinct(), sites)
        .where(_follows_link())
        .withColumn("disposition", link_disposition(F.col("link_target")))
        .withColumn("redirect_ts", F.col("ts") + millis_to_interval(delay_ms))
        .drop("link_target", "ts", "panel")
    )


def normalize_keys(events: DataFrame, sites: DataFrame) -> DataFrame:
    """Map Escape key events to a ``command`` ('close_viewer' or 'hide_panel') and drop unmapped events."""
    command = F.when(is_viewer_escape(), "close_viewer").when(
        _hides_on_escape(), "hide_panel"
    )
    key_events = _with_panel_settings(
        events.where(is_viewer_escape() | is_escape("keydown")), sites
    )
    return (
        key_events.withColumn("command", command).dropna(subset="command").drop("panel")
    )


def _with_panel_settings(events: DataFrame, sites: DataFrame) -> DataFrame:
    return skew_join(events, sites.select("site_id", "panel"), ["site_id"], "left")


def _hides_on_escape() -> Column:
    return is_escape("keydown") & F.col("panel.hide_on_escape")


def _follows_link() -> Column:
    return F.col("panel.hide_on_click") & is_navigable(
        F.col("href"), F.col("panel.panel_id")
    )


def _touch_start() -> RunningAggregate:
    return latest(F.when(F.col("action") == "touch", F.struct("x", "y")))


def _keep_first_swipes(actions: Sequences) -> Sequences:
    """Keep only each touch's first move that qualifies as a swipe. It consumes the touch even if the panel is hidden."""
    is_start = F.col("action") == "touch"
    is_move = F.col("action") == "swipe"
    is_valid_swipe = is_swipe(
        F.col("side"), F.col("start.x") - F.col("x"), F.col("start.y") - F.col("y")
    )
    return (
        actions.where(~is_move | is_valid_swipe)
        .running(
            follows_start=latest(F.when(is_start | is_move, is_start), inclusive=False)
        )
        .where(F.when(is_move, F.col("follows_start")).otherwise(~is_start))
    )


def _is_toggle() -> Column:
    return F.col("action") == "toggle"


def _toggles_before() -> RunningAggregate:
    return total(_is_toggle(), inclusive=False)


def _toggles_at_last_hide() -> RunningAggregate:
    return latest(F.when(~_is_toggle(), F.col("toggles")), inclusive=False)


def _was_visible() -> Column:
    """Check whether the panel was visible before this signal, i.e. the toggle count since the last hide is odd."""
    return (F.col("toggles") - F.zeroifnull("toggles_at_hide")) % 2 == 1


def _opens() -> Column:
    return _is_toggle() & ~_was_visible()
