WITH ranges AS (
    SELECT * FROM breakpoints WHERE origin = 'style' AND raw_query IS NULL AND coalesce(lo, hi) IS NOT NULL
), labelled AS (
    SELECT view_id, v.site_id, coalesce(bp_name, '(none)') AS bp_name, visitor_id, load_ms
    FROM page_views v
    LEFT JOIN ranges r ON r.site_id = v.site_id AND (r.lo IS NULL OR r.lo <= width) AND (r.hi IS NULL OR width <= r.hi)
), members AS (
    SELECT DISTINCT level, if(starts_with(level, 'site'), site_id, NULL) AS site_id,
           if(ends_with(level, 'breakpoint'), bp_name, NULL) AS bp_name, view_id, visitor_id, load_ms
    FROM labelled, (SELECT unnest(['site_breakpoint', 'site', 'breakpoint', 'all']) AS level)
)
SELECT level, site_id, bp_name, count(*) AS n_views, count(DISTINCT visitor_id) AS n_visitors,
       avg(load_ms) AS avg_load_ms
FROM members
GROUP BY ALL
