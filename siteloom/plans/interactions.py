"""Jobs that replay browser events: locks, image viewers, panels and gestures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteloom.functions.events import EVENT_ORDER, LOCK_MS
from siteloom.operators import gestures, panel, viewer
from siteloom.operators.joins import skew_join
from siteloom.operators.locks import throttle
from siteloom.operators.statistics import exact_percentiles
from siteloom.operators.timeline import build_interaction_timeline
from siteloom.sources.tables import read_table, read_views, overwrite_table

SWIPE_DISTANCE_THRESHOLDS = (25, 50, 100)
SWIPE_DRIFT_THRESHOLDS = (10, 20, 40)


def click_throttle(
    spark: SparkSession, data_dir: str, lock_ms: int = LOCK_MS
) -> DataFrame:
    """Throttle clicks per view and return each accepted click with the number of clicks dropped during its lock."""
    clicks = (
        _read_events(spark, data_dir)
        .where(F.col("kind") == "click")
        .select("view_id", *EVENT_ORDER)
    )
    accepted_click_cols = [
        F.max(F.when(F.col("accepted"), F.col(name))).alias(name)
        for name in EVENT_ORDER
    ]
    return (
        throttle(clicks, ["view_id"], lock_ms)
        .groupBy("view_id", "locked_until")
        .agg(*accepted_click_cols, F.count_if(~F.col("accepted")).alias("n_dropped"))
        .select("event_id", "view_id", "ts", "n_dropped")
    )


def site_event_rate_limit(
    spark: SparkSession, data_dir: str, lock_ms: int = LOCK_MS
) -> DataFrame:
    """Count accepted and dropped events per site and day when all of a site's events are throttled by one lock."""
    is_accepted = F.col("accepted")
    return (
        throttle(
            _read_events(spark, data_dir).select("site_id", *EVENT_ORDER),
            ["site_id"],
            lock_ms,
        )
        .groupBy("site_id", F.col("ts").cast("date").alias("event_date"))
        .agg(
            F.count_if(is_accepted).alias("n_accepted"),
            F.count_if(~is_accepted).alias("n_dropped"),
            F.max_by("event_id", F.when(is_accepted, F.col("ts"))).alias(
                "last_accepted_event"
            ),
        )
    )


def gallery_viewer_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build gallery image viewer sessions and write them to ``viewer_sessions``."""
    commands = viewer.filter_accepted_commands(
        viewer.extract_viewer_actions(_read_events(spark, data_dir), loads=False)
    )
    sessions = viewer.viewer_sessions(commands).select(
        "open_event",
        "view_id",
        "gallery_no",
        "open_ts",
        "hidden_ts",
        "n_images",
        "last_href",
    )
    return overwrite_table(sessions, out_dir, "viewer_sessions")


def image_reveal_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the viewer was still visible at each loaded image's scheduled reveal time."""
    return viewer.state_at_delay(
        viewer.replay_with_checks(
            viewer.extract_viewer_actions(_read_events(spark, data_dir))
        )
    )


def gallery_top_images(
    spark: SparkSession, data_dir: str, n_images: int = 5
) -> DataFrame:
    """Return each site's top gallery images by number of accepted opens."""
    commands = viewer.filter_accepted_commands(
        viewer.extract_viewer_actions(_read_events(spark, data_dir), loads=False)
    )
    return viewer.top_images(commands, n_images)


def image_load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, 95th percentile and maximum click-to-load image latency per site."""
    latencies = viewer.compute_load_latencies(
        viewer.extract_viewer_actions(_read_events(spark, data_dir))
    )
    summary = exact_percentiles(latencies, "site_id", "latency_ms", [50, 95, 100])
    return summary.withColumnsRenamed(
        {
            "n_known": "n_paired",
            "n_unknown": "n_unpaired",
            "p50": "p50_ms",
            "p95": "p95_ms",
            "p100": "max_ms",
        }
    )


def panel_toggle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute panel visibility after each toggle or hide event, using default settings."""
    states = panel.compute_toggle_state(
        panel.extract_default_signals(_read_events(spark, data_dir))
    )
    return states.select("event_id", "view_id", "action", "visible", "changed")


def panel_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each panel's open intervals and close reasons using its site's settings, and write ``panel_sessions``."""
    sessions = panel.panel_sessions(
        _read_events(spark, data_dir), _read_sites(spark, data_dir)
    )
    return overwrite_table(
        sessions.drop("close_event", "hiding_site"), out_dir, "panel_sessions"
    )


def panel_hide_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delayed scroll and form resets after a panel hides, flagging those that fire after it reopens."""
    snapshots = (
        read_table(spark, data_dir, "form_fields")
        .select("view_id", "ts", "form_id")
        .distinct()
    )
    form_locations = read_table(spark, data_dir, "form_places")
    panel_snapshots = skew_join(
        snapshots, form_locations.where("in_panel"), ["form_id"], "left_semi"
    )
    sites = _read_sites(spark, data_dir)
    sessions = panel.panel_sessions(_read_events(spark, data_dir), sites)
    return panel.compute_resets_on_hide(
        sessions, sites, read_table(spark, data_dir, "panel_options"), panel_snapshots
    )


def panel_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the destination, target window and time of each redirect triggered by a panel link click."""
    return panel.compute_link_redirects(
        _read_events(spark, data_dir), _read_sites(spark, data_dir)
    )


def escape_key_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map Escape key events to close commands."""
    commands = panel.normalize_keys(
        _read_events(spark, data_dir), _read_sites(spark, data_dir)
    )
    return commands.select(
        "event_id", "view_id", "ts", "gallery_no", "command"
    ).distinct()


def swipe_gestures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each panel touch gesture with the move event, if any, that triggers swipe-to-close."""
    classified = gestures.classify_gestures(
        gestures.filter_panel_touches(_read_events(spark, data_dir)),
        _read_sites(spark, data_dir),
    )
    return classified.select(
        F.col("start.event_id").alias("start_event"),
        "view_id",
        "side",
        "n_moves",
        F.col("swipe.event_id").alias("swipe_event"),
        "swipe.dx",
        "swipe.dy",
    )


def swipe_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the gestures that would qualify as swipes for each distance threshold, drift threshold and panel side."""
    return gestures.sweep_thresholds(
        gestures.filter_panel_touches(_read_events(spark, data_dir)),
        SWIPE_DISTANCE_THRESHOLDS,
        SWIPE_DRIFT_THRESHOLDS,
    )


def page_interaction_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a timeline of page, gallery, panel and form changes for each view, including delayed effects."""
    views = read_views(spark, data_dir, "path", "started_at", "load_ms")
    fields = read_table(spark, data_dir, "form_fields")
    return build_interaction_timeline(
        views, _read_events(spark, data_dir), fields, _read_sites(spark, data_dir)
    )


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ui_events")


def _read_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sites")
