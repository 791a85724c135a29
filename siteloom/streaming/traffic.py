"""Stream processing of page views: hourly counts per breakpoint and clicks made before a page was ready."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteloom.functions.events import ready_at
from siteloom.functions.times import epoch_micros, truncate_to_hour, interval_to_millis
from siteloom.operators.ranges import or_no_range, with_range_names
from siteloom.streaming.feeds import (
    filter_on_time,
    union_with_arrivals,
    with_event_time_watermark,
)
from siteloom.streaming.output import StreamOutput

TRAFFIC_SCHEMA = (
    "hour_start timestamp_ntz, bp_name string, n_views bigint, n_mobile bigint"
)
PRELOAD_CLICK_SCHEMA = (
    "event_id bigint, view_id bigint, site_id bigint, path string, after_ms double"
)

# Maximum time after a view starts in which clicks are joined to it, even if the page never becomes ready.
PRELOAD_WINDOW_MS = 60_000


def count_breakpoint_traffic(
    views: DataFrame, ranges: DataFrame, output: StreamOutput
) -> DataFrame:
    """Upsert view counts per hour and range name into ``hourly_traffic`` and return the table.

    Counts include the current partial hour. The state store is used only for deduplication. The join on site runs per
    micro-batch, where a hot site can be split across tasks.
    """
    key_cols = ["hour_start", "bp_name"]
    traffic = output.keyed_table("hourly_traffic", TRAFFIC_SCHEMA, key_cols)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        hourly = batch_df.withColumn(
            "hour_start", truncate_to_hour(F.col("started_at"))
        )
        increments = with_range_names(hourly, ranges, names=F.col("width")).select(
            "hour_start",
            F.explode(or_no_range(F.col("names"))).alias("bp_name"),
            F.lit(1).alias("n_views"),
            F.col("mobile").eqNullSafe(True).cast("int").alias("n_mobile"),
        )
        previous = traffic.read(before=batch_id).where(
            F.col("hour_start") >= hourly.agg(F.min("hour_start")).scalar()
        )
        grouped = increments.unionByName(previous).groupBy(*key_cols)
        traffic.upsert(
            grouped.agg(*[F.sum(name).alias(name) for name in ("n_views", "n_mobile")]),
            batch_id,
        )

    unique_views = _deduplicate_on_time(views, "view_id", "started_at", "clock").select(
        "site_id", "started_at", "width", "mobile"
    )
    output.run(
        output.in_steps(
            union_with_arrivals(unique_views, views, "started_at"), process_batch
        )
    )
    return traffic.read()


def detect_preload_clicks(
    views: DataFrame, events: DataFrame, output: StreamOutput
) -> DataFrame:
    """Append clicks made while their page was still preloading to ``preload_clicks`` and return the table.

    The stream-stream join is keyed on view and minute, so a long-lived view does not accumulate state under one key.
    The time bounds let Spark evict state on both sides as the watermark advances. The ids and timestamps of rejected
    views and clicks are appended to ``untimely_rows``.
    """
    first_minute = _minute_bucket(F.col("started_at"))
    view_starts = (
        _deduplicate_on_time(views, "view_id", "started_at", "view_clock")
        .select("view_id", "site_id", "path", "started_at", "load_ms", "view_clock")
        .withColumn("minute", F.explode(F.array(first_minute, first_minute + 1)))
    )
    all_clicks = events.where(F.col("kind") == "click")
    clicks = (
        _deduplicate_on_time(all_clicks, "event_id", "ts", "click_clock")
        .select("event_id", F.col("view_id").alias("clicked_view"), "ts", "click_clock")
        .withColumn("click_minute", _minute_bucket(F.col("ts")))
    )
    window_end = F.col("view_clock") + F.expr(
        f"INTERVAL {PRELOAD_WINDOW_MS} MILLISECONDS"
    )
    join_conditions = [
        F.col("view_id") == F.col("clicked_view"),
        F.col("minute") == F.col("click_minute"),
        F.col("click_clock").between(F.col("view_clock"), window_end),
        F.isnull("load_ms")
        | (F.col("ts") < ready_at(F.col("started_at"), F.col("load_ms"))),
    ]
    after_ms = interval_to_millis(F.col("ts") - F.col("started_at")).alias("after_ms")
    preload_clicks = view_starts.join(clicks, join_conditions).select(
        "event_id", "view_id", "site_id", "path", after_ms
    )
    combined_feed = views.withColumnRenamed("started_at", "ts").unionByName(
        all_clicks, allowMissingColumns=True
    )
    stream = union_with_arrivals(
        preload_clicks, combined_feed.select("view_id", "event_id", "ts", "received_at")
    )
    output.run(output.in_steps(stream, partial(output.append, "preload_clicks")))
    return output.read("preload_clicks", PRELOAD_CLICK_SCHEMA)


def _deduplicate_on_time(
    feed: DataFrame, id_col: str, event_time_col: str, watermark_col: str
) -> DataFrame:
    """Return the deduplicated on-time rows. Ids are evicted from state as the watermark advances."""
    return with_event_time_watermark(
        filter_on_time(feed, event_time_col), watermark_col, F.col(event_time_col)
    ).dropDuplicates([id_col, watermark_col])


def _minute_bucket(ts: Column) -> Column:
    return F.floor(epoch_micros(ts) / (PRELOAD_WINDOW_MS * 1000))
