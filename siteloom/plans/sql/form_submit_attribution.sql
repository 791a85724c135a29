WITH views AS (
    SELECT DISTINCT site_id, visitor_id, view_id, path, (started_at, view_id) AS moment FROM page_views
), conversions AS (
    FROM views WHERE view_id IN (SELECT view_id FROM form_fields WHERE form_event = 'submit')
), touches AS (
    SELECT v.site_id, v.path, v.moment, min(c.moment) AS conversion
    FROM views v JOIN conversions c
      ON v.site_id = c.site_id AND v.moment <= c.moment AND (v.visitor_id = c.visitor_id OR v.view_id = c.view_id)
    GROUP BY ALL
), shares AS (
    SELECT *, 1 / count(*) OVER journey AS share, min(moment) OVER journey AS beginning
    FROM touches WINDOW journey AS (PARTITION BY conversion)
)
SELECT site_id, path, count(*) AS n_touches, count(*) FILTER (moment = beginning) AS n_first,
       count(*) FILTER (moment = conversion) AS n_last, sum(share) AS credit
FROM shares GROUP BY ALL
