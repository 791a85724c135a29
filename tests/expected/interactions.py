from collections import defaultdict
from types import SimpleNamespace

from tests.support.tables import grouped, ms

EVENT_SORT_KEYS = "ts event_id"


def _matches_event(event, kind, area):
    return (event.kind, event.area) == (kind, area)


def _is_viewer_open_event(event):
    return _matches_event(event, "click", "gallery_link") and (
        event.href or ""
    ).endswith((".jpg", ".gif", ".png", ".mp4"))


def _closes(event):
    return _matches_event(event, "click", "modal") or (
        _matches_event(event, "keypress", "modal") and event.key_code == 27
    )


def _group_throttled_events(events):
    """Group events into bursts: an accepted event followed by those dropped during its throttle window."""
    bursts = []
    for event in events:
        if not bursts or event.ts - bursts[-1][0].ts >= ms(600):
            bursts.append([])
        bursts[-1].append(event)
    return bursts


def click_throttle(tables):
    for clicks in grouped(
        (e for e in tables.rows("ui_events") if e.kind == "click"),
        "view_id",
        EVENT_SORT_KEYS,
    ).values():
        yield from (
            (accepted.event_id, accepted.view_id, accepted.ts, len(dropped))
            for accepted, *dropped in _group_throttled_events(clicks)
        )


def site_event_rate_limit(tables):
    for site_id, events in grouped(
        tables.rows("ui_events"), "site_id", EVENT_SORT_KEYS
    ).items():
        event_ids_by_day = defaultdict(lambda: ([], []))
        for burst in _group_throttled_events(events):
            for event in burst:
                event_ids_by_day[event.ts.date()][event is not burst[0]].append(
                    event.event_id
                )
        for day, (accepted, dropped) in event_ids_by_day.items():
            yield site_id, day, len(accepted), len(dropped), (
                accepted[-1] if accepted else None
            )


def _group_viewer_events(tables):
    """Yield the accepted open/close commands and the load events for each gallery viewer."""
    gallery_events = (
        event for event in tables.rows("ui_events") if event.gallery_no is not None
    )
    for events in grouped(
        gallery_events, "view_id gallery_no", EVENT_SORT_KEYS
    ).values():
        accepted = []
        for event in events:
            throttle_expired = not accepted or event.ts - accepted[-1].ts >= ms(600)
            if throttle_expired and (
                _is_viewer_open_event(event)
                or (_closes(event) and accepted and _is_viewer_open_event(accepted[-1]))
            ):
                accepted.append(event)
        yield accepted, [
            event for event in events if _matches_event(event, "load", "modal")
        ]


def gallery_viewer_sessions(tables):
    for commands, _ in _group_viewer_events(tables):
        open_events = []
        for command in [*commands, None]:
            if command and _is_viewer_open_event(command):
                open_events.append(command)
            elif open_events:
                first = open_events[0]
                hidden_ts = command and command.ts + ms(125)
                yield first.event_id, first.view_id, first.gallery_no, first.ts, hidden_ts, len(
                    open_events
                ), open_events[
                    -1
                ].href
                open_events = []


def image_reveal_state(tables):
    for commands, loads in _group_viewer_events(tables):
        state_changes = [
            (
                (command.ts, command.href)
                if _is_viewer_open_event(command)
                else (command.ts + ms(125), None)
            )
            for command in commands
        ]
        for load in loads:
            check_ts = load.ts + ms(275)
            visible_href = next(
                (href for ts, href in reversed(state_changes) if ts <= check_ts), None
            )
            yield load.event_id, load.view_id, load.gallery_no, check_ts, visible_href is not None, visible_href


def gallery_top_images(tables):
    impressions = [
        SimpleNamespace(
            site_id=command.site_id,
            href=command.href,
            view_id=command.view_id,
            time=next_command.ts - command.ts,
        )
        for commands, _ in _group_viewer_events(tables)
        for command, next_command in zip(commands, commands[1:] + commands[-1:])
        if _is_viewer_open_event(command)
    ]
    for site_id, site_impressions in grouped(impressions, "site_id").items():
        image_stats = [
            (
                href,
                len(rows),
                len({row.view_id for row in rows}),
                sum((row.time for row in rows), ms(0)) / ms(1),
            )
            for href, rows in grouped(site_impressions, "href").items()
        ]
        image_stats.sort(key=lambda stats: (-stats[1], -stats[3], stats[0]))
        yield from (
            (site_id, rank, *stats) for rank, stats in enumerate(image_stats[:5], 1)
        )


def _is_swipe(start, move, side):
    if None in (start.x, start.y, move.x, move.y):
        return False
    dx, dy = move.x - start.x, move.y - start.y
    deltas_by_side = {
        "left": (-dx, dy),
        "right": (dx, dy),
        "top": (-dy, dx),
        "bottom": (dy, dx),
    }
    main_axis_delta, cross_axis_delta = deltas_by_side.get(side, (0, 0))
    return main_axis_delta > 50 and abs(cross_axis_delta) < 20


def _iter_panel_signals(events, panels):
    touch_start = None
    for event in events:
        panel = panels.get(event.site_id) or defaultdict(lambda: None)
        if _matches_event(event, "click", "toggle"):
            yield event, "toggle"
        elif event.kind in ("click", "touchend") and event.area == "body":
            yield event, "body"
        elif (
            event.kind == "keydown" and event.key_code == 27 and panel["hide_on_escape"]
        ):
            yield event, "escape"
        elif _matches_event(event, "click", "panel_link"):
            targets_panel = (
                panel["panel_id"] is not None and event.href == f"#{panel['panel_id']}"
            )
            if targets_panel or (
                panel["hide_on_click"] and event.href not in (None, "", "#")
            ):
                yield event, "link"
        elif _matches_event(event, "touchstart", "panel"):
            touch_start = event
        elif (
            _matches_event(event, "touchmove", "panel")
            and touch_start
            and panel["hide_on_swipe"]
        ):
            if _is_swipe(touch_start, event, panel["side"]):
                touch_start = None
                yield event, "swipe"


def panel_sessions(tables):
    panels = {site.site_id: site.panel for site in tables.rows("sites")}
    for view_id, events in grouped(
        tables.rows("ui_events"), "view_id", EVENT_SORT_KEYS
    ).items():
        open_event = None
        for event, cause in _iter_panel_signals(events, panels):
            if open_event:
                yield open_event.event_id, view_id, open_event.ts, event.ts, cause
            open_event = event if cause == "toggle" and not open_event else None
        if open_event:
            yield open_event.event_id, view_id, open_event.ts, None, None


def panel_hide_resets(tables):
    panels = {site.site_id: site.panel for site in tables.rows("sites")}
    options_by_site = {
        row.site_id: row
        for row in tables.rows("panel_options")
        if row.reset_forms or row.reset_scroll
    }
    panel_form_ids = {row.form_id for row in tables.rows("form_places") if row.in_panel}
    fields_by_view = grouped(
        (row for row in tables.rows("form_fields") if row.form_id in panel_form_ids),
        "view_id",
        "ts form_id",
    )
    for view_id, events in grouped(
        tables.rows("ui_events"), "view_id", EVENT_SORT_KEYS
    ).items():
        state_history, hide_events, visible = [], [], False
        for event, cause in _iter_panel_signals(events, panels):
            panel = panels.get(event.site_id) or {}
            targets_panel = (
                cause == "link"
                and panel["panel_id"] is not None
                and event.href == f"#{panel['panel_id']}"
            )
            if (
                visible
                and cause != "toggle"
                and not targets_panel
                and event.site_id in options_by_site
            ):
                hide_events.append(
                    (event, cause, event.ts + ms(max(panel.get("delay_ms") or 0, 0)))
                )
            visible = cause == "toggle" and not visible
            state_history.append((event.ts, visible))
        for event, cause, reset_ts in hide_events:
            options = options_by_site[event.site_id]
            reset_form_id = [
                None,
                *[
                    field.form_id
                    for field in fields_by_view[view_id]
                    if field.ts <= reset_ts and options.reset_forms
                ],
            ][-1]
            reopened = [visible for ts, visible in state_history if ts <= reset_ts][-1]
            yield event.event_id, view_id, cause, reset_ts, reopened, bool(
                options.reset_scroll
            ), reset_form_id
