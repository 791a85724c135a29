SELECT DISTINCT event_id, site_id, view_id, href,
       if(link_target = '_blank', 'new_window', 'same_window') AS disposition,
       ts + to_milliseconds(coalesce(panel.delay_ms, 0)::BIGINT + 10) AS redirect_ts
FROM ui_events JOIN sites USING (site_id)
WHERE kind = 'click' AND area = 'panel_link' AND panel.hide_on_click
  AND href NOT IN ('', '#') AND href IS DISTINCT FROM ('#' || panel.panel_id)
