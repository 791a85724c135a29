WITH marked AS (
    SELECT *, max(ts) FILTER (kind = 'click') OVER (PARTITION BY view_id, gallery_no ORDER BY ts, event_id) AS asked_at
    FROM (SELECT DISTINCT * FROM ui_events)
    WHERE gallery_no IS NOT NULL
      AND (kind = 'load' AND area = 'modal'
           OR kind = 'click' AND area = 'gallery_link' AND right(href, 4) IN ('.jpg', '.gif', '.png', '.mp4'))
), sorted AS (
    SELECT site_id, count(asked_at) AS n_paired, count(*) - count(asked_at) AS n_unpaired,
           list_sort(list((epoch_us(ts) - epoch_us(asked_at)) / 1000) FILTER (asked_at IS NOT NULL)) AS latencies
    FROM marked WHERE kind = 'load'
    GROUP BY site_id
)
SELECT site_id, n_paired, n_unpaired, latencies[ceil(n_paired * 0.5)::BIGINT] AS p50_ms,
       latencies[ceil(n_paired * 0.95)::BIGINT] AS p95_ms, latencies[-1] AS max_ms
FROM sorted
