"""Stream processing of click locks, image viewers, panels and swipes.

Events are buffered in Spark's state store to restore event-time order. Each micro-batch is prefixed with one or two
rows per key that represent its previous state, then passed through the same operators as the batch jobs. This keeps
the business logic in one place, splits hot views the same way, and preserves a key's state across any idle period.

Every job appends late, future-dated and out-of-order events to its ``untimely_rows`` table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteloom.functions.events import (
    EVENT_ORDER,
    LOCK_MS,
    PANEL_SIDES,
    REVEAL_MS,
    is_image_load,
)
from siteloom.functions.times import millis_to_interval
from siteloom.operators import gestures, panel, viewer
from siteloom.operators.locks import throttle
from siteloom.operators.viewer import VIEWER_KEY
from siteloom.session import run_concurrently
from siteloom.sources.keyed_table import KeyedTable
from siteloom.sources.scratch import materialize
from siteloom.streaming.feeds import (
    order_by_event_time,
    filter_on_time,
    union_with_arrivals,
)
from siteloom.streaming.lookups import looking_up
from siteloom.streaming.output import StreamOutput

CLICK_SCHEMA = "event_id bigint, view_id bigint, ts timestamp_ntz, area string"
SESSION_SCHEMA = "open_event bigint, view_id bigint, gallery_no int, open_ts timestamp_ntz, hidden_ts timestamp_ntz, n_images bigint"
REVEAL_SCHEMA = (
    "event_id bigint, view_id bigint, check_ts timestamp_ntz, revealed boolean"
)
PANEL_SCHEMA = "view_id bigint, visible boolean, n_opens bigint, last_event bigint, last_ts timestamp_ntz"
SWIPE_SCHEMA = "start_event bigint, view_id bigint, side string, swipe_event bigint, swipe_ts timestamp_ntz"

_LAST_SESSION_SCHEMA = f"{SESSION_SCHEMA}, last_open_event bigint, last_open_ts timestamp_ntz, close_event bigint, close_ts timestamp_ntz"
_LAST_TOUCH_SCHEMA = "view_id bigint, event_id bigint, site_id bigint, ts timestamp_ntz, x double, y double, spent boolean"


def throttle_clicks(events: DataFrame, output: StreamOutput) -> DataFrame:
    """Append clicks not blocked by their view's lock to ``accepted_clicks`` and return the table."""
    lock_holders = output.keyed_table("lock_holders", CLICK_SCHEMA, ["view_id"])

    def process_batch(clicks: DataFrame, batch_id: int) -> None:
        throttled = throttle(
            _union_with_previous(clicks, lock_holders.read(before=batch_id)),
            ["view_id"],
        )
        accepted = materialize(throttled.where("accepted"))
        max_ts = accepted.agg(F.max("ts")).scalar()
        run_concurrently(
            output.spark,
            lambda: output.append(
                "accepted_clicks",
                accepted.where("is_new").select(*clicks.columns),
                batch_id,
            ),
            lambda: lock_holders.replace(
                accepted.where(F.col("ts") + millis_to_interval(LOCK_MS) > max_ts),
                batch_id,
            ),
        )

    clicks = (
        filter_on_time(events)
        .where(F.col("kind") == "click")
        .select("event_id", "view_id", "ts", "area")
    )
    output.run(output.in_steps(_order_with_arrivals(clicks, events), process_batch))
    return output.read("accepted_clicks", CLICK_SCHEMA)


def track_viewer_sessions(events: DataFrame, output: StreamOutput) -> DataFrame:
    """Append closed sessions to ``viewer_sessions``, flush open ones when the feed ends, and return the table."""
    last_sessions = output.keyed_table(
        "last_sessions", _LAST_SESSION_SCHEMA, VIEWER_KEY
    )
    is_closed = F.col("close_ts").isNotNull()

    def process_batch(commands: DataFrame, batch_id: int) -> None:
        previous = lookup.rows(commands, before=batch_id)
        replayed = viewer.filter_accepted_commands(
            _restore_viewer_actions(commands, previous)
        )
        sessions = materialize(
            _merge_resumed_sessions(viewer.viewer_sessions(replayed), previous)
        )
        run_concurrently(
            output.spark,
            lambda: output.append(
                "viewer_sessions", sessions.where(is_closed), batch_id
            ),
            lambda: _save_last_sessions(last_sessions, sessions, batch_id),
        )

    def flush_open_sessions(batch_id: int) -> None:
        output.append(
            "viewer_sessions", last_sessions.read().where(~is_closed), batch_id + 1
        )

    with looking_up(last_sessions) as lookup:
        output.run(
            output.in_steps(
                _order_with_arrivals(
                    viewer.extract_viewer_actions(filter_on_time(events), loads=False),
                    events,
                ),
                process_batch,
                flush_open_sessions,
            )
        )
    return output.read("viewer_sessions", SESSION_SCHEMA)


def decide_reveals(events: DataFrame, output: StreamOutput) -> DataFrame:
    """Append each loaded image's viewer visibility at check time to ``image_reveals`` and return the table."""
    last_sessions = output.keyed_table(
        "last_sessions", _LAST_SESSION_SCHEMA, VIEWER_KEY
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        actions = _restore_viewer_actions(
            batch_df, lookup.rows(batch_df, before=batch_id)
        )
        replayed = viewer.replay_with_checks(actions).materialized()
        reveals = viewer.state_at_delay(replayed).drop("shown_href")
        sessions = viewer.viewer_sessions(replayed.where(F.col("accepted")))
        run_concurrently(
            output.spark,
            lambda: output.append("image_reveals", reveals, batch_id),
            lambda: _save_last_sessions(last_sessions, sessions, batch_id),
        )

    def get_due_ts(is_load: Column) -> Column:
        """Return the due time, delaying loads until their check so all commands up to then have been emitted."""
        return F.col("ts") + millis_to_interval(F.when(is_load, REVEAL_MS).otherwise(0))

    ordered = order_by_event_time(
        viewer.extract_viewer_actions(filter_on_time(events)),
        events,
        get_due_ts(viewer.is_action("load")),
    )
    with looking_up(last_sessions) as lookup:
        output.run(
            output.in_steps(
                union_with_arrivals(ordered, events, due=get_due_ts(is_image_load())),
                process_batch,
            )
        )
    return output.read("image_reveals", REVEAL_SCHEMA)


def track_panels(events: DataFrame, output: StreamOutput) -> DataFrame:
    """Upsert each view's panel state, assuming default settings, into ``panel_states`` and return the table."""
    states = output.keyed_table("panel_states", PANEL_SCHEMA, ["view_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous = lookup.rows(batch_df, before=batch_id).withColumnsRenamed(
            {"last_ts": "ts", "last_event": "event_id"}
        )
        seed_toggles = previous.where("visible").select(
            "view_id", *EVENT_ORDER, F.lit("toggle").alias("action")
        )
        new_states = panel.compute_toggle_state(
            _union_with_previous(batch_df, seed_toggles)
        ).where("is_new")
        state_struct = F.struct(
            F.col("ts").alias("last_ts"),
            F.col("event_id").alias("last_event"),
            "visible",
        )
        updated = (
            previous.unionByName(
                new_states.withColumn(
                    "n_opens", F.col("visible").cast("bigint")
                ).select(*previous.columns)
            )
            .groupBy("view_id")
            .agg(F.sum("n_opens").alias("n_opens"), F.max(state_struct).alias("last"))
        )
        states.upsert(updated.select("view_id", "n_opens", "last.*"), batch_id)

    with looking_up(states) as lookup:
        output.run(
            output.in_steps(
                _order_with_arrivals(
                    panel.extract_default_signals(filter_on_time(events)), events
                ),
                process_batch,
            )
        )
    return states.read()


def detect_swipes(
    events: DataFrame, sites: DataFrame, output: StreamOutput
) -> DataFrame:
    """Append each gesture's first panel-closing move on swipe-enabled sites to ``swipes`` and return the table."""
    last_touches = output.keyed_table("last_touches", _LAST_TOUCH_SCHEMA, ["view_id"])
    has_swipe = F.col("swipe").isNotNull()
    can_swipe = (F.col("hide_on_swipe") & F.col("side").isin(*PANEL_SIDES)).eqNullSafe(
        True
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        active_touches = lookup.rows(batch_df, before=batch_id).where(~F.col("spent"))
        restored_starts = active_touches.withColumn("kind", F.lit("touchstart")).select(
            *gestures.TOUCH_COLUMNS
        )
        classified = materialize(
            gestures.classify_gestures(batch_df.unionByName(restored_starts), sites)
        )
        swipes = classified.where(has_swipe & F.col("hide_on_swipe")).select(
            F.col("start.event_id").alias("start_event"),
            "view_id",
            "side",
            F.col("swipe.event_id").alias("swipe_event"),
            F.col("swipe.ts").alias("swipe_ts"),
        )
        touches = classified.select(
            "view_id", "start.*", (has_swipe | ~can_swipe).alias("spent")
        )
        # Views with no swipe-eligible touches have no state to save and no existing state to overwrite.
        eligible_views = classified.where(can_swipe).select("view_id").distinct()
        latest_starts = _get_latest_per_key(touches, ["view_id"], EVENT_ORDER).join(
            eligible_views, "view_id"
        )
        run_concurrently(
            output.spark,
            lambda: output.append("swipes", swipes, batch_id),
            lambda: last_touches.upsert(
                latest_starts, batch_id, obsolete=F.col("spent")
            ),
        )

    with looking_up(last_touches) as lookup:
        output.run(
            output.in_steps(
                _order_with_arrivals(
                    gestures.filter_panel_touches(filter_on_time(events)), events
                ),
                process_batch,
            )
        )
    return output.read("swipes", SWIPE_SCHEMA)


def _order_with_arrivals(df: DataFrame, events: DataFrame) -> DataFrame:
    return union_with_arrivals(order_by_event_time(df, events), events)


def _union_with_previous(new_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    return new_df.withColumn("is_new", F.lit(True)).unionByName(
        previous_df.withColumn("is_new", F.lit(False))
    )


def _get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*df.columns), F.struct(*order_by)).alias("row"))
        .select("row.*")
    )


def _restore_viewer_actions(actions: DataFrame, last_sessions: DataFrame) -> DataFrame:
    """Union the batch's actions with each viewer's last accepted open and close commands to restore its lock state."""

    def build_command(action: str, prefix: str) -> Column:
        ts = F.col(f"{prefix}_ts").alias("ts")
        event_id = F.col(f"{prefix}_event").alias("event_id")
        return F.struct(F.lit(action).alias("action"), ts, event_id)

    previous = last_sessions.select(
        *VIEWER_KEY,
        F.inline(
            F.array(build_command("open", "last_open"), build_command("close", "close"))
        ),
    )
    return actions.unionByName(
        previous.where(F.isnotnull("ts")), allowMissingColumns=True
    )


def _merge_resumed_sessions(sessions: DataFrame, last_sessions: DataFrame) -> DataFrame:
    """Restore the original start and image count of resumed sessions, dropping those already closed and emitted."""
    previous = last_sessions.select(
        F.col("last_open_event").alias("open_event"),
        F.struct(*last_sessions.columns).alias("earlier"),
    )
    merged_columns = {
        "open_event": F.coalesce("earlier.open_event", "open_event"),
        "open_ts": F.coalesce("earlier.open_ts", "open_ts"),
        "n_images": F.col("n_images") + F.zeroifnull(F.col("earlier.n_images") - 1),
    }
    joined = sessions.join(previous, "open_event", "left")
    return (
        joined.where(F.isnull("earlier.close_ts"))
        .withColumns(merged_columns)
        .select(*last_sessions.columns)
    )


def _save_last_sessions(
    last_sessions: KeyedTable, sessions: DataFrame, batch_id: int
) -> None:
    """Upsert each viewer's latest session. Closed sessions can be evicted once their lock has expired."""
    lock_expired = (
        F.col("close_ts") + millis_to_interval(LOCK_MS)
        <= sessions.agg(F.max("last_open_ts")).scalar()
    )
    last_sessions.upsert(
        _get_latest_per_key(sessions, VIEWER_KEY, ["open_ts"]),
        batch_id,
        obsolete=lock_expired,
    )
