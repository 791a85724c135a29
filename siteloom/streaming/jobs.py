"""Streaming jobs that read from directories of incoming Parquet log files.

Each job returns its output table. Rerunning a job with the same output resumes from its checkpoint.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from siteloom.operators.ranges import get_site_ranges
from siteloom.sources.tables import load_pages, read_table
from siteloom.streaming import content, interactions, traffic
from siteloom.streaming.feeds import read_feed
from siteloom.streaming.output import StreamOutput


@dataclass(frozen=True)
class StreamInput:
    """Inputs of a streaming job: static tables in ``data_dir`` and incoming logs in ``<feed_dir>/<table>``."""

    spark: SparkSession
    data_dir: str
    feed_dir: str
    files_per_batch: int = 1000

    def table(self, name: str) -> DataFrame:
        """Read a static table."""
        return read_table(self.spark, self.data_dir, name)

    def feed(self, name: str) -> DataFrame:
        """Read a log as a streaming DataFrame."""
        return read_feed(self.spark, self.feed_dir, name, self.files_per_batch)


def stream_click_throttle(source: StreamInput, output: StreamOutput) -> DataFrame:
    """Throttle each view's clicks by event time, regardless of arrival order, and append to ``accepted_clicks``."""
    return interactions.throttle_clicks(source.feed("ui_events"), output)


def stream_gallery_sessions(source: StreamInput, output: StreamOutput) -> DataFrame:
    """Append image viewer sessions to ``viewer_sessions`` as they close."""
    return interactions.track_viewer_sessions(source.feed("ui_events"), output)


def stream_image_reveal(source: StreamInput, output: StreamOutput) -> DataFrame:
    """Check whether each loaded image's viewer is still visible at reveal time and append to ``image_reveals``."""
    return interactions.decide_reveals(source.feed("ui_events"), output)


def stream_panel_toggle(source: StreamInput, output: StreamOutput) -> DataFrame:
    """Upsert each view's current panel state into ``panel_states``."""
    return interactions.track_panels(source.feed("ui_events"), output)


def stream_swipe_gestures(source: StreamInput, output: StreamOutput) -> DataFrame:
    """Detect panel-closing swipes, at most one per touch, and append them to ``swipes``."""
    return interactions.detect_swipes(
        source.feed("ui_events"), source.table("sites"), output
    )


def stream_breakpoint_traffic(source: StreamInput, output: StreamOutput) -> DataFrame:
    """Count page views per hour and active script range across all sites, and upsert into ``hourly_traffic``."""
    ranges = get_site_ranges(source.table("breakpoints"), "script")
    return traffic.count_breakpoint_traffic(source.feed("page_views"), ranges, output)


def stream_preload_clicks(source: StreamInput, output: StreamOutput) -> DataFrame:
    """Detect clicks made during a page's preload phase and append them to ``preload_clicks``."""
    return traffic.detect_preload_clicks(
        source.feed("page_views"), source.feed("ui_events"), output
    )


def stream_form_cleanup(source: StreamInput, output: StreamOutput) -> DataFrame:
    """Clean submitted form fields and append each to ``clean_fields`` exactly once."""
    return content.clean_submitted_fields(source.feed("form_fields"), output)


def stream_nav_index(source: StreamInput, output: StreamOutput) -> DataFrame:
    """Maintain an index of every page's navigation links in ``nav_index``."""
    pages = load_pages(
        source.spark, source.data_dir, "site_id", "path", "modified_at", "size_bytes"
    )
    return content.index_navigation(source.feed("file_changes"), pages, output)
