"""Reconstruct gallery image viewer state from browser events.

There is one viewer per gallery and page view. Opening or closing it acquires a 600 ms lock, during which further
commands are ignored. A close is a no-op unless the viewer is open.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteloom.functions.events import (
    EVENT_ORDER,
    HIDE_MS,
    LOCK_MS,
    REVEAL_MS,
    is_image_load,
    is_image_request,
    is_viewer_close,
)
from siteloom.functions.times import interval_to_millis, millis_to_interval
from siteloom.operators.locks import accept_with_fixed_lock
from siteloom.operators.sequences import Sequences, next_value, latest, total

VIEWER_KEY = ("view_id", "gallery_no")


def is_viewer_event(loads: bool = True) -> Column:
    """Match open and close commands, plus image loads if ``loads`` is set, that have a non-null ``gallery_no``."""
    is_command = is_image_request() | is_viewer_close()
    return F.col("gallery_no").isNotNull() & (
        is_command | is_image_load() if loads else is_command
    )


def extract_viewer_actions(events: DataFrame, loads: bool = True) -> DataFrame:
    """Select viewer events and label each with an ``action``: 'open' (with its ``href``), 'close' or 'load'."""
    action = (
        F.when(is_image_request(), "open")
        .when(is_viewer_close(), "close")
        .otherwise("load")
    )
    href = F.when(is_image_request(), F.col("href"))
    viewer_events = events.where(is_viewer_event(loads))
    return viewer_events.select(
        "site_id", *VIEWER_KEY, *EVENT_ORDER, action.alias("action"), href.alias("href")
    )


def is_action(name: str) -> Column:
    """Check whether a row from ``extract_viewer_actions`` has the given action."""
    return F.col("action") == name


def filter_accepted_commands(actions: DataFrame, lock_ms: int = LOCK_MS) -> Sequences:
    """Return the open and close commands accepted by each viewer."""
    commands = Sequences.of_log(
        actions.where(~is_action("load")), VIEWER_KEY, EVENT_ORDER
    )
    return accept_with_fixed_lock(
        commands, F.col("ts"), lock_ms, closes=is_action("close")
    ).where(F.col("accepted"))


def viewer_sessions(commands: Sequences) -> DataFrame:
    """Return one row per session, from an accepted open to the next accepted close, if any.

    Each row includes the first and last open, ``n_images``, ``close_event``, ``close_ts`` and ``hidden_ts``, the time
    at which the viewer finishes fading out.
    """
    open_ts, close_ts = (
        F.when(is_action(name), F.col("ts")) for name in ("open", "close")
    )
    sessionized = commands.running(
        session_no=total(is_action("close"), inclusive=False)
    )
    sessions = sessionized.rows.groupBy(*VIEWER_KEY, "session_no").agg(
        F.min_by("event_id", "ts").alias("open_event"),
        F.min("ts").alias("open_ts"),
        F.count(open_ts).alias("n_images"),
        F.max_by("event_id", open_ts).alias("last_open_event"),
        F.max(open_ts).alias("last_open_ts"),
        F.max_by("href", open_ts).alias("last_href"),
        F.max_by("event_id", close_ts).alias("close_event"),
        F.max(close_ts).alias("close_ts"),
    )
    return sessions.drop("session_no").withColumn(
        "hidden_ts", F.col("close_ts") + millis_to_interval(HIDE_MS)
    )


def replay_with_checks(actions: DataFrame, delay_ms: int = REVEAL_MS) -> Sequences:
    """Order each viewer's actions, with loads delayed by ``delay_ms``, and flag which commands are ``accepted``."""
    ts = F.col("ts")
    shifted = actions.withColumns(
        {
            "ts": F.when(
                is_action("load"), ts + millis_to_interval(delay_ms)
            ).otherwise(ts),
            "is_check": is_action("load"),
        }
    )
    ordered = Sequences.of_log(shifted, VIEWER_KEY, ["ts", "is_check", "event_id"])
    return accept_with_fixed_lock(
        ordered, F.when(~F.col("is_check"), ts), LOCK_MS, closes=is_action("close")
    )


def state_at_delay(replayed: Sequences) -> DataFrame:
    """Return the viewer's visibility and displayed image at ``check_ts`` for each load from ``replay_with_checks``."""
    is_accepted = F.col("accepted")
    states = replayed.running(
        last_command=latest(F.when(is_accepted, F.struct("action", "ts"))),
        last_href=latest(F.when(is_accepted, F.col("href"))),
    )
    is_fading = F.col("ts") < F.col("last_command.ts") + millis_to_interval(HIDE_MS)
    is_revealed = ((F.col("last_command.action") == "open") | is_fading).eqNullSafe(
        True
    )
    return states.rows.where("is_check").select(
        "event_id",
        *VIEWER_KEY,
        F.col("ts").alias("check_ts"),
        is_revealed.alias("revealed"),
        F.when(is_revealed, F.col("last_href")).alias("shown_href"),
    )


def top_images(commands: Sequences, n: int = 5) -> DataFrame:
    """Return each site's ``n`` most opened images, with distinct page view counts and total display time."""
    opens = commands.running(next_ts=next_value(F.col("ts"))).rows.where(
        is_action("open")
    )
    image_stats = opens.groupBy("site_id", "href").agg(
        F.count("*").alias("n_opens"),
        F.count_distinct("view_id").alias("n_views"),
        interval_to_millis(F.sum(F.coalesce("next_ts", "ts") - F.col("ts"))).alias(
            "shown_ms"
        ),
    )
    # Spark applies the top-N limit per task before this shuffle, so sites with many images stay cheap.
    rank_window = Window.partitionBy("site_id").orderBy(
        F.desc("n_opens"), F.desc("shown_ms"), "href"
    )
    ranked = image_stats.withColumn("place", F.row_number().over(rank_window)).where(
        F.col("place") <= n
    )
    return ranked.select("site_id", "place", "href", "n_opens", "n_views", "shown_ms")


def compute_load_latencies(actions: DataFrame) -> DataFrame:
    """Return each load's ``site_id`` and ``latency_ms`` since the most recent preceding open, accepted or not."""
    paired = Sequences.of_log(
        actions.where(~is_action("close")).drop("href"), VIEWER_KEY, EVENT_ORDER
    ).running(requested_at=latest(F.when(is_action("open"), F.col("ts"))))
    latency = interval_to_millis(F.col("ts") - F.col("requested_at"))
    return paired.rows.where(is_action("load")).select(
        "site_id", latency.alias("latency_ms")
    )
