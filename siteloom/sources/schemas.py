"""Declared schemas of the input tables. Timestamps are timezone-naive and interpreted as UTC.

The five logs (file_changes, reorder_calls, page_views, ui_events, form_fields) have at-least-once
delivery: rows with the same ID are exact duplicates, and every job counts them once.
"""

SCHEMAS = {
    # One row per site: slide-in panel settings, grid gutters in rem, and a theme map (group -> key -> value).
    "sites": """
        site_id bigint, host string,
        panel struct<panel_id: string, side: string, delay_ms: int,
                     hide_on_click: boolean, hide_on_escape: boolean, hide_on_swipe: boolean>,
        gutter_cols double, gutter_rows double, theme map<string, map<string, string>>""",
    # Snapshot of published files before the logs begin, one row per site and path. Images and videos have no content.
    "site_files": """
        file_id bigint, site_id bigint, path string, modified_at timestamp_ntz, size_bytes bigint,
        content string""",
    # Change log of uploads ('put', with the full new file) and deletions ('delete').
    "file_changes": """
        change_id bigint, site_id bigint, path string, change_kind string, changed_at timestamp_ntz,
        received_at timestamp_ntz, size_bytes bigint, content string""",
    # Pages crawled from other hosts.
    "pages": "page_id bigint, url string, html string",
    # Per-site 'style' and 'script' lists of named width ranges (inclusive; null is unbounded) or raw media conditions.
    "breakpoints": "site_id bigint, origin string, bp_name string, lo int, hi int, raw_query string",
    # Style declarations in source order. ``token_path`` references the theme; ``queries`` names enclosing breakpoints.
    "style_decls": """
        decl_id bigint, site_id bigint, selector string, queries array<string>, keyframes string,
        property string, value_items array<string>, token_path array<string>, vendored boolean""",
    # CSS 'property' and 'value' terms that require vendor prefixes.
    "prefix_terms": "term string, applies_to string",
    # The page editor's layout block trees; root blocks have no parent.
    "layout_blocks": """
        block_id bigint, site_id bigint, parent_id bigint, pos int, class_names string, pinned boolean""",
    # Requests to move a block to the front of its siblings, or back.
    "reorder_calls": """
        call_id bigint, block_id bigint, ts timestamp_ntz, to_front boolean, received_at timestamp_ntz""",
    # Page loads, with the viewport size in pixels. ``started_at`` is a client-side timestamp.
    "page_views": """
        view_id bigint, site_id bigint, visitor_id bigint, path string, referrer_path string,
        started_at timestamp_ntz, received_at timestamp_ntz, load_ms int, width double, height double,
        browser string, mobile boolean, object_fit boolean""",
    # Browser events: event type, target page area, and link, key or coordinates.
    "ui_events": """
        event_id bigint, site_id bigint, view_id bigint, ts timestamp_ntz, received_at timestamp_ntz,
        kind string, area string, gallery_no int, href string, link_target string, key_code int,
        x double, y double""",
    # Snapshots of forms at 'load', 'submit' or 'reset', one row per control, taken before any clean-up.
    "form_fields": """
        form_id bigint, pos int, site_id bigint, view_id bigint, form_event string, ts timestamp_ntz,
        received_at timestamp_ntz, field_name string, field_type string, field_value string,
        placeholder string, default_value string, checked string, choices array<string>""",
    # Whether a site's panel resets its forms and its scroll position after it is hidden.
    "panel_options": "site_id bigint, reset_forms boolean, reset_scroll boolean",
    # Whether each snapshot's form was inside the slide-in panel.
    "form_places": "form_id bigint, in_panel boolean",
}
