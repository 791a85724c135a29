"""Expected output of each streaming job after all input has been processed."""

from datetime import timedelta
from pathlib import Path

from siteloom.plans.sql import get_sql_statements
from tests.expected import interactions
from tests.expected.documents import Document
from tests.expected.pages import list_depth, find_nav_anchors
from tests.support.tables import Tables, write_tables


def write_on_time_tables(tables: Tables, folder: Path) -> Tables:
    """Write a copy of the tables, excluding views and events received late or before their event time."""
    rows = {
        name: tables.rows(name)
        for name in (
            "sites",
            "breakpoints",
            "site_files",
            "file_changes",
            "form_fields",
        )
    }
    for name, event_time_col in (("page_views", "started_at"), ("ui_events", "ts")):
        delays = (
            (row, row.received_at - getattr(row, event_time_col))
            for row in tables.rows(name)
        )
        rows[name] = [
            row
            for row, delay in delays
            if timedelta(0) <= delay <= timedelta(minutes=10)
        ]
    return write_tables(
        folder, **{name: [vars(row) for row in table] for name, table in rows.items()}
    )


def stream_click_throttle(on_time_tables):
    areas = {event.event_id: event.area for event in on_time_tables.rows("ui_events")}
    return [
        (*click[:3], areas[click[0]])
        for click in interactions.click_throttle(on_time_tables)
    ]


def stream_gallery_sessions(on_time_tables):
    return [
        session[:-1] for session in interactions.gallery_viewer_sessions(on_time_tables)
    ]


def stream_image_reveal(on_time_tables):
    return [
        (*reveal[:2], *reveal[3:5])
        for reveal in interactions.image_reveal_state(on_time_tables)
    ]


def stream_panel_toggle(on_time_tables):
    return on_time_tables.sql(f"""
        SELECT view_id, last(visible ORDER BY ts, event_id), count(*) FILTER (visible AND changed),
               last(event_id ORDER BY ts, event_id), max(ts)
        FROM ({get_sql_statements()["panel_toggle_state"]}) JOIN ui_events USING (event_id, view_id)
        GROUP BY view_id""")[1]


def stream_swipe_gestures(on_time_tables):
    return on_time_tables.sql(f"""
        SELECT start_event, g.view_id, side, swipe_event, move.ts
        FROM ({get_sql_statements()["swipe_gestures"]}) g
        JOIN ui_events touch ON touch.event_id = start_event
        JOIN ui_events move ON move.event_id = swipe_event
        JOIN sites ON sites.site_id = touch.site_id AND panel.hide_on_swipe""")[1]


def stream_breakpoint_traffic(on_time_tables):
    return on_time_tables.sql(f"""
        SELECT date_trunc('hour', started_at), name, count(*), count(*) FILTER (mobile)
        FROM (SELECT view_id, unnest(if(len(active) = 0, ['(none)'], active)) AS name
              FROM ({get_sql_statements()["page_setup"]}))
        JOIN page_views USING (view_id)
        GROUP BY ALL""")[1]


def stream_preload_clicks(on_time_tables):
    return on_time_tables.sql(
        """
        SELECT event_id, view_id, v.site_id, path, (epoch_us(ts) - epoch_us(started_at)) / 1000 AS after_ms
        FROM page_views v JOIN ui_events USING (view_id)
        WHERE kind = 'click' AND after_ms BETWEEN 0 AND 60000 AND (load_ms IS NULL OR after_ms - 100 < load_ms)"""
    )[1]


def stream_form_cleanup(on_time_tables):
    return on_time_tables.sql(
        """
        SELECT form_id, pos, site_id, field_name,
               if(typed_in AND field_value = placeholder, '', field_value) AS clean, clean IS DISTINCT FROM field_value
        FROM (SELECT *, field_type IN ('text', 'password', 'textarea') AS typed_in FROM form_fields)
        WHERE form_event = 'submit' AND (typed_in AND ends_with(field_name, '-polyfill-field')) IS NOT true"""
    )[1]


def stream_nav_index(on_time_tables):
    _, pages = on_time_tables.sql(f"""
        SELECT site_id, path, content
        FROM ({get_sql_statements()["site_publish_merge"]})
        JOIN (SELECT content FROM site_files UNION SELECT content FROM file_changes) ON sha256(content) = sha256
        WHERE ends_with(path, '.html')""")
    return [
        (site_id, path, pos, list_depth(a), a["href"] or None)
        for site_id, path, content in pages
        for pos, a in enumerate(find_nav_anchors(Document(content).html))
    ]
