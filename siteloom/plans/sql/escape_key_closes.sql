SELECT DISTINCT event_id, view_id, ts, gallery_no, if(kind = 'keypress', 'close_viewer', 'hide_panel') AS command
FROM ui_events LEFT JOIN sites USING (site_id)
WHERE key_code = 27 AND (kind = 'keypress' AND area = 'modal' OR kind = 'keydown' AND panel.hide_on_escape)
