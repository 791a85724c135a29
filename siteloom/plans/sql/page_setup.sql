WITH ranges AS (
    SELECT * FROM breakpoints WHERE origin = 'script' AND raw_query IS NULL AND coalesce(lo, hi) IS NOT NULL
)
SELECT view_id, site_id, coalesce(browser = 'ie', false) AS is_ie, coalesce(mobile, false) AS is_mobile,
       object_fit IS NOT true AS image_fallback,
       started_at + to_milliseconds(load_ms::BIGINT + 100) AS ready_at,
       (SELECT coalesce(list(bp_name ORDER BY bp_name), []) FROM ranges r
        WHERE r.site_id = v.site_id
          AND (r.lo IS NULL OR r.lo <= v.width) AND (r.hi IS NULL OR v.width <= r.hi)) AS active
FROM (SELECT DISTINCT * FROM page_views) v
