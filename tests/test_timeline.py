from siteloom.plans.interactions import page_interaction_timeline
from siteloom.session import PARTITION_ROWS, changed_settings
from tests.expected import interactions
from tests.support.tables import (
    START_TIME,
    assert_same_rows,
    make_event,
    grouped,
    ms,
    write_tables,
)


def test_single_view_timeline_from_start_to_redirect(spark, tmp_path):
    form_field = {
        "pos": 0,
        "view_id": 1,
        "field_type": "text",
        "field_value": "Name",
        "placeholder": "Name",
    }
    tables = write_tables(
        tmp_path,
        sites=[{"site_id": 1, "panel": {"hide_on_click": True, "delay_ms": 300}}],
        page_views=[
            {
                "view_id": 1,
                "path": "index.html",
                "started_at": START_TIME,
                "load_ms": 100,
            }
        ],
        form_fields=[
            {
                **form_field,
                "form_id": 7,
                "form_event": "submit",
                "ts": START_TIME + ms(1800),
            }
        ]
        * 2,
        ui_events=[
            make_event(1, 150, "click", "gallery_link", href="a.jpg"),
            make_event(2, 160, "click", "gallery_link", href="locked-out.jpg"),
            make_event(3, 300, "load", "modal"),
            make_event(4, 1000, "keypress", "modal", key_code=27),
            make_event(5, 1100, "click", "toggle"),
            make_event(6, 2000, "click", "panel_link", href="b.html"),
        ],
    )
    rows = page_interaction_timeline(spark, tables.folder).orderBy("step_no").collect()
    assert [((row.at - START_TIME) / ms(1), *row[3:-1]) for row in rows] == [
        (0, "page", "started", "index.html", 1, False, True, 0, False),
        (150, "viewer", "opened", "a.jpg", 1, False, True, 1, False),
        (200, "page", "ready", None, 1, True, False, 1, False),
        (575, "viewer", "image_revealed", "a.jpg", 3, True, False, 1, False),
        (1000, "viewer", "closing", None, 4, False, False, 1, False),
        (1100, "panel", "opened", None, 5, False, False, 1, True),
        (1125, "viewer", "hidden", None, 4, True, False, 0, True),
        (1600, "viewer", "image_cleared", None, 4, True, False, 0, True),
        (1800, "form", "submit", "placeholders blanked: 1", 7, False, False, 0, True),
        (2000, "panel", "closed", "link", 6, False, False, 0, False),
        (2310, "page", "redirected", "b.html", 6, True, False, 0, False),
    ]


def test_image_reveal_follows_simultaneous_open_in_same_gallery(spark, tmp_path):
    events = [
        make_event(1, 0, "load", "modal", gallery_no=1),
        make_event(2, 0, "load", "modal"),
        make_event(3, 275, "click", "gallery_link", href="a.jpg", gallery_no=1),
        make_event(4, 275, "click", "toggle"),
    ]
    timeline_df = page_interaction_timeline(
        spark, write_tables(tmp_path, ui_events=events).folder
    ).orderBy("step_no")
    assert timeline_df.select(
        "component", "change", "gallery_no", "viewers_visible"
    ).collect() == [
        ("viewer", "opened", 1, 1),
        ("panel", "opened", None, 1),
        ("viewer", "image_revealed", 1, 1),
    ]


def test_timeline_matches_per_component_references(spark, tables):
    rows = page_interaction_timeline(spark, tables.folder).collect()
    rows_by_change = grouped(rows, "component change")

    def get_change_times(*change_key):
        return [(row.view_id, row.at) for row in rows_by_change[change_key]]

    viewer_sessions = list(interactions.gallery_viewer_sessions(tables))
    panel_sessions = list(interactions.panel_sessions(tables))
    assert_same_rows(
        get_change_times("viewer", "opened"),
        [(session[1], session[3]) for session in viewer_sessions],
    )
    assert_same_rows(
        get_change_times("viewer", "hidden"),
        [(session[1], session[4]) for session in viewer_sessions if session[4]],
    )
    assert_same_rows(
        get_change_times("panel", "opened"),
        [(session[1], session[2]) for session in panel_sessions],
    )
    assert_same_rows(
        get_change_times("panel", "closed"),
        [(session[1], session[3]) for session in panel_sessions if session[3]],
    )
    reveals = interactions.image_reveal_state(tables)
    assert_same_rows(
        get_change_times("viewer", "image_revealed"),
        [(reveal[1], reveal[3]) for reveal in reveals if reveal[4]],
    )
    assert all(
        row.viewers_visible for row in rows_by_change["viewer", "image_revealed"]
    )
    for steps in grouped(rows, "view_id", "at step_no").values():
        assert [step.step_no for step in steps] == list(range(len(steps)))


def test_splitting_hot_view_preserves_timeline(spark, odd, request):
    expected = page_interaction_timeline(spark, odd.folder).collect()
    request.getfixturevalue("tiny_tasks")
    assert_same_rows(page_interaction_timeline(spark, odd.folder), expected)


def test_large_log_produces_same_timeline_in_bounded_partitions(spark, odd, request):
    expected = page_interaction_timeline(spark, odd.folder).collect()
    request.getfixturevalue("tiny_tasks")
    with changed_settings(spark, {PARTITION_ROWS: str(len(expected) // 8)}):
        partitions = page_interaction_timeline(spark, odd.folder).rdd.glom().collect()
    assert_same_rows([row for partition in partitions for row in partition], expected)
    assert max(map(len, partitions)) < len(expected) / 4
