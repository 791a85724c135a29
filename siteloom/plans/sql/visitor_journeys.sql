WITH clicks AS (
    SELECT view_id, count(DISTINCT event_id) AS n
    FROM ui_events WHERE kind = 'click' AND area IN ('nav_link', 'panel_link')
    GROUP BY view_id
), marked AS (
    SELECT *, visitor_id IS NULL OR started_at > lag(started_at) OVER visitor + INTERVAL 30 MINUTE AS begins
    FROM (SELECT DISTINCT * FROM page_views)
    WINDOW visitor AS (PARTITION BY site_id, visitor_id ORDER BY started_at, view_id)
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY site_id, visitor_id ORDER BY started_at, view_id) AS visit
    FROM marked
)
SELECT first(view_id ORDER BY started_at, view_id) AS first_view_id, site_id, visitor_id,
       min(started_at) AS first_at, max(started_at) AS last_at,
       first(path ORDER BY started_at, view_id) AS entry_path, last(path ORDER BY started_at, view_id) AS exit_path,
       count(*) AS n_views, coalesce(sum(n), 0)::BIGINT AS n_nav_clicks
FROM numbered LEFT JOIN clicks USING (view_id)
GROUP BY site_id, visitor_id, visit
