WITH ranges AS (
    SELECT * FROM breakpoints WHERE origin = 'script' AND raw_query IS NULL AND coalesce(lo, hi) IS NOT NULL
), steps AS (
    SELECT event_id, view_id, ts, v.site_id, x,
           coalesce(lag(x) OVER (PARTITION BY view_id ORDER BY ts, event_id), width) AS earlier
    FROM (SELECT DISTINCT * FROM ui_events WHERE kind = 'resize' AND x IS NOT NULL)
    JOIN (SELECT DISTINCT * FROM page_views) v USING (view_id)
)
SELECT event_id, view_id, ts,
       coalesce(string_agg(bp_name, ',' ORDER BY bp_name)
           FILTER ((r.lo IS NULL OR r.lo <= earlier) AND (r.hi IS NULL OR earlier <= r.hi)), '') AS from_names,
       coalesce(string_agg(bp_name, ',' ORDER BY bp_name)
           FILTER ((r.lo IS NULL OR r.lo <= x) AND (r.hi IS NULL OR x <= r.hi)), '') AS to_names
FROM steps JOIN ranges r USING (site_id)
GROUP BY event_id, view_id, ts
HAVING from_names <> to_names
