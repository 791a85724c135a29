"""Read logs as streams, separate on-time rows from rejected ones, and restore event-time order.

A feed delivers rows in the order they were received. A row is on time if it was received at most ten minutes after
its event time. This depends only on the row itself, so results are independent of micro-batch boundaries. An on-time
row can fall behind the watermark only if the feed delivers it out of order; such rows are quarantined like late rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from siteloom.functions.times import (
    as_instant,
    epoch_micros,
    millis_to_interval,
    timestamp_literal,
)
from siteloom.sources.schemas import SCHEMAS

ALLOWED_DELAY_MS = 10 * 60 * 1000
# The extra second covers rows that arrive exactly at the allowed delay and checks due shortly after their event.
WATERMARK_DELAY_MS = ALLOWED_DELAY_MS + 1000
END_OF_FEED_DATE = "9000-01-01"
IS_END_COL = "is_end"
ARRIVED_COL = "arrived"


def read_feed(
    spark: SparkSession, feed_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files in ``<feed_dir>/<table>``, oldest first, with the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(f"{feed_dir}/{table}")


def create_end_of_feed_marker(spark: SparkSession, table: str) -> DataFrame:
    """Create the sentinel row that ends a bounded feed and makes the jobs flush all buffered rows."""
    values = [
        F.lit(END_OF_FEED_DATE if field.dataType == TimestampNTZType() else None)
        .cast(field.dataType)
        .alias(field.name)
        for field in StructType.fromDDL(SCHEMAS[table])
    ]
    return spark.range(0, 1, 1, 1).select(*values)


def close_feed(spark: SparkSession, feed_dir: str, table: str) -> None:
    """Append the end-of-feed marker. Events that arrive after it are quarantined."""
    create_end_of_feed_marker(spark, table).write.mode("append").parquet(
        f"{feed_dir}/{table}"
    )


def filter_on_time(feed: DataFrame, event_time_col: str = "ts") -> DataFrame:
    """Return the rows received within the allowed delay after their event time."""
    return feed.where(
        (_classify_arrival(event_time_col) == "on_time") & ~_is_end_of_feed()
    )


def union_with_arrivals(
    df: DataFrame,
    feed: DataFrame,
    event_time_col: str = "ts",
    due: Column | None = None,
) -> DataFrame:
    """Union ``df`` with the raw ``feed`` rows, each wrapped in an ``arrived`` struct.

    ``df`` must be derived from ``feed`` with a watermark on ``due``.
    """
    due_ts = F.col(event_time_col) if due is None else due
    arrived = F.struct(
        *feed.columns,
        _classify_arrival(event_time_col).alias("arrival"),
        epoch_micros(due_ts).alias("due_micros"),
    )
    return df.unionByName(
        feed.where(~_is_end_of_feed()).select(arrived.alias(ARRIVED_COL)),
        allowMissingColumns=True,
    )


def is_rejected_arrival(watermark_ms: int) -> Column:
    """Return whether an ``arrived`` row is late, future-dated, or due at or before the watermark."""
    return (F.col(ARRIVED_COL)["arrival"] != "on_time") | (
        F.col(ARRIVED_COL)["due_micros"] <= watermark_ms * 1000
    )


def untimely_rows(rejected_df: DataFrame) -> DataFrame:
    """Unpack rejected rows, with the reason in ``arrival``: 'late', 'future' (clock skew) or 'out_of_order'."""
    return (
        rejected_df.select(f"{ARRIVED_COL}.*")
        .drop("due_micros")
        .replace("on_time", "out_of_order", "arrival")
    )


def with_event_time_watermark(df: DataFrame, col_name: str, ts: Column) -> DataFrame:
    """Add ``ts`` as the event-time column ``col_name``, with a watermark delay that covers all on-time rows."""
    return df.withColumn(col_name, as_instant(ts)).withWatermark(
        col_name, f"{WATERMARK_DELAY_MS} milliseconds"
    )


def order_by_event_time(
    events: DataFrame, feed: DataFrame, due: Column | None = None
) -> DataFrame:
    """Deduplicate the on-time ``events`` from ``feed`` and emit them in event-time order across micro-batches.

    Each event is buffered in Spark's state store until the watermark passes its ``due`` time (``ts`` by default). The
    whole event is the state key, which removes duplicates and distributes a hot view across all tasks. If the feed
    ends, the last batch also contains a row with ``is_end`` set.
    """
    # Emit the end-of-feed marker twice: the later copy advances the watermark past the earlier one.
    end_ts = F.col("received_at")
    end_markers = feed.where(_is_end_of_feed()).select(
        F.lit(True).alias(IS_END_COL),
        F.explode(
            F.array(end_ts, end_ts + millis_to_interval(2 * WATERMARK_DELAY_MS))
        ).alias("due"),
    )
    pending = events.withColumns(
        {IS_END_COL: F.lit(False), "due": F.col("ts") if due is None else due}
    )
    watermarked = with_event_time_watermark(
        pending.unionByName(end_markers, allowMissingColumns=True), "due", F.col("due")
    )
    return watermarked.groupBy(*pending.columns).count().drop("due", "count")


def _classify_arrival(event_time_col: str) -> Column:
    received_ts = F.col("received_at")
    event_ts = F.col(event_time_col)
    deadline = event_ts + millis_to_interval(ALLOWED_DELAY_MS)
    return (
        F.when(received_ts < event_ts, "future")
        .when(received_ts > deadline, "late")
        .otherwise("on_time")
    )


def _is_end_of_feed() -> Column:
    return F.col("received_at") == timestamp_literal(END_OF_FEED_DATE)
