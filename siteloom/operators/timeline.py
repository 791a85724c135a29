"""Build a single timeline of all state changes during a page view.

Page, gallery, panel and form events are replayed by their own operators. The results are unioned into a common
schema, timer-delayed effects are timestamped when they fire, and the rows are numbered per view.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteloom.functions.events import HIDE_MS, LOCK_MS, ready_at
from siteloom.functions.text import join_text
from siteloom.functions.times import millis_to_interval
from siteloom.operators.forms import fill_defaults, reset_by_type, strip_defaults
from siteloom.operators.panel import compute_link_redirects, panel_sessions
from siteloom.operators.sequences import Sequences, latest, place, total
from siteloom.operators.viewer import (
    is_action,
    replay_with_checks,
    state_at_delay,
    extract_viewer_actions,
)
from siteloom.sources.scratch import materialize


def build_interaction_timeline(
    views: DataFrame, events: DataFrame, fields: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return one row per state change, numbered by ``step_no`` within its view.

    Each row has a timestamp (``at``), ``component``, ``change``, ``detail``, the ID of the view, event or form that
    caused it, and whether a timer ``delayed`` it. ``preloading``, ``viewers_visible`` and ``panel_visible`` hold the
    page state after the change, and ``gallery_no`` identifies the viewer within the page. On equal timestamps, timers
    sort before new input, except for image reveals, which sort last because they depend on the resulting state.
    """
    change_dfs = [
        _page_changes(views),
        *_viewer_changes(events),
        *_panel_changes(events, sites),
        _form_changes(fields),
    ]
    is_reveal = F.col("change") == "image_revealed"
    changes = materialize(
        reduce(DataFrame.unionByName, change_dfs).withColumn("is_reveal", is_reveal)
    )

    def get_state_delta(component: str, start_change: str, end_change: str) -> Column:
        is_component = F.col("component") == component
        return F.when(is_component & (F.col("change") == start_change), 1).when(
            is_component & (F.col("change") == end_change), -1
        )

    order = ["at", "is_reveal", "immediate", "cause_id", "component", "change"]
    timeline = Sequences.of(changes, ["view_id"], order).running(
        step_no=place(),
        loading=total(get_state_delta("page", "started", "ready")),
        viewers=total(get_state_delta("viewer", "opened", "hidden")),
        panels=total(get_state_delta("panel", "opened", "closed")),
    )
    return timeline.rows.select(
        "view_id",
        "step_no",
        "at",
        "component",
        "change",
        "detail",
        "cause_id",
        (~F.col("immediate")).alias("delayed"),
        (F.col("loading") > 0).alias("preloading"),
        F.col("viewers").cast("int").alias("viewers_visible"),
        (F.col("panels") > 0).alias("panel_visible"),
        "gallery_no",
    )


def _change_struct(
    name: Column | str,
    timestamp: Column,
    cause_col: str,
    detail: Column | None = None,
    delayed: bool = False,
) -> Column:
    return F.struct(
        timestamp.alias("at"),
        F.lit(name).alias("change"),
        F.lit(detail).cast("string").alias("detail"),
        F.col(cause_col).alias("cause_id"),
        F.lit(not delayed).alias("immediate"),
    )


def _explode_changes(df: DataFrame, component: str, *changes: Column) -> DataFrame:
    """Explode each input row into one row per change, dropping changes with a null timestamp."""
    gallery_no = (
        F.col("gallery_no")
        if component == "viewer"
        else F.lit(None).cast("int").alias("gallery_no")
    )
    exploded = df.select(
        "view_id",
        F.lit(component).alias("component"),
        gallery_no,
        F.inline(F.array(*changes)),
    )
    return exploded.where(F.col("at").isNotNull())


def _page_changes(views: DataFrame) -> DataFrame:
    return _explode_changes(
        views,
        "page",
        _change_struct("started", F.col("started_at"), "view_id", F.col("path")),
        _change_struct(
            "ready",
            ready_at(F.col("started_at"), F.col("load_ms")),
            "view_id",
            delayed=True,
        ),
    )


def _viewer_changes(events: DataFrame) -> list[DataFrame]:
    replayed = (
        replay_with_checks(extract_viewer_actions(events))
        .where(F.col("accepted") | F.col("is_check"))
        .materialized()
    )
    accepted_actions = (
        replayed.where(F.col("accepted"))
        .running(previous=latest(F.col("action"), inclusive=False))
        .rows
    )
    open_ts, close_ts = (
        F.when(is_action(name), F.col("ts")) for name in ("open", "close")
    )
    open_change = F.when(F.col("previous") == "open", "image_swapped").otherwise(
        "opened"
    )
    reveal = _change_struct(
        "image_revealed",
        F.col("check_ts"),
        "event_id",
        F.col("shown_href"),
        delayed=True,
    )
    return [
        _explode_changes(
            accepted_actions,
            "viewer",
            _change_struct(open_change, open_ts, "event_id", F.col("href")),
            _change_struct("closing", close_ts, "event_id"),
            _change_struct(
                "hidden",
                close_ts + millis_to_interval(HIDE_MS),
                "event_id",
                delayed=True,
            ),
            _change_struct(
                "image_cleared",
                close_ts + millis_to_interval(LOCK_MS),
                "event_id",
                delayed=True,
            ),
        ),
        _explode_changes(state_at_delay(replayed).where("revealed"), "viewer", reveal),
    ]


def _panel_changes(events: DataFrame, sites: DataFrame) -> list[DataFrame]:
    navigation_change = F.when(
        F.col("disposition") == "new_window", "window_opened"
    ).otherwise("redirected")
    return [
        _explode_changes(
            panel_sessions(events, sites),
            "panel",
            _change_struct("opened", F.col("open_ts"), "open_event"),
            _change_struct("closed", F.col("close_ts"), "close_event", F.col("cause")),
        ),
        _explode_changes(
            compute_link_redirects(events, sites),
            "page",
            _change_struct(
                navigation_change,
                F.col("redirect_ts"),
                "event_id",
                F.col("href"),
                delayed=True,
            ),
        ),
    ]


def _form_changes(fields: DataFrame) -> DataFrame:
    event = F.col("form_event")
    after_reset = reset_by_type(strip_defaults(fields)).withColumnRenamed(
        "shows_placeholder", "restored"
    )
    is_affected = (
        F.when(event == "load", F.col("shows_placeholder"))
        .when(event == "submit", F.col("blanked"))
        .when(event == "reset", F.col("restored"))
    )
    form_events = (
        fill_defaults(after_reset)
        .select(
            "view_id",
            "form_id",
            "form_event",
            "pos",
            "ts",
            is_affected.alias("affected"),
        )
        .dropna(subset="affected")
        .distinct()
        .groupBy("view_id", "form_id", "form_event")
        .agg(F.min("ts").alias("ts"), F.count_if("affected").alias("n"))
    )
    detail = join_text(
        "placeholders ",
        F.when(event == "submit", "blanked: ").otherwise("shown: "),
        F.col("n"),
    )
    return _explode_changes(
        form_events, "form", _change_struct(event, F.col("ts"), "form_id", detail)
    )
