WITH ranges AS (
    SELECT * FROM breakpoints WHERE origin = 'style' AND raw_query IS NULL AND coalesce(lo, hi) IS NOT NULL
)
SELECT DISTINCT view_id, bp_name, site_id, width
FROM page_views JOIN ranges r USING (site_id)
WHERE (r.lo IS NULL OR r.lo <= width) AND (r.hi IS NULL OR width <= r.hi)
