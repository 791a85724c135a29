SELECT site_id, ts::DATE AS event_date, count(*) AS n_events, count(DISTINCT view_id) AS n_views,
       count(*) FILTER (kind = 'click' AND area = 'gallery_link' AND right(href, 4) IN ('.jpg', '.gif', '.png', '.mp4'))
           AS n_media_clicks,
       count(*) FILTER (kind = 'click' AND area = 'toggle') AS n_toggles, max(ts) AS last_ts
FROM (SELECT DISTINCT * FROM ui_events)
GROUP BY ALL
