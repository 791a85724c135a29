WITH named AS (
    SELECT view_id, v.site_id, width,
           coalesce(string_agg(bp_name, ',' ORDER BY bp_name) FILTER (origin = 'script'), '') AS script_names,
           coalesce(string_agg(bp_name, ',' ORDER BY bp_name) FILTER (origin = 'style'), '') AS style_names
    FROM (SELECT DISTINCT * FROM page_views WHERE width IS NOT NULL) v
    LEFT JOIN breakpoints r ON r.site_id = v.site_id AND raw_query IS NULL AND coalesce(lo, hi) IS NOT NULL
        AND (r.lo IS NULL OR r.lo <= width) AND (r.hi IS NULL OR width <= r.hi)
    GROUP BY ALL
)
SELECT site_id, script_names, style_names, count(*) AS n_views, min(width) AS min_width, max(width) AS max_width
FROM named
WHERE script_names <> style_names
GROUP BY ALL
