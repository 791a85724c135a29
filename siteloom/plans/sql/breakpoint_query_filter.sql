WITH ranges AS (
    SELECT * FROM breakpoints WHERE origin = 'style' AND raw_query IS NULL AND coalesce(lo, hi) IS NOT NULL
), tests AS (
    SELECT site_id, bp_name, op, width,
           CASE op
               WHEN '>=' THEN lo IS NULL OR width >= lo
               WHEN '<=' THEN hi IS NULL OR width <= hi
               WHEN '>' THEN coalesce(width >= hi::BIGINT + 1, false)
               WHEN '<' THEN coalesce(width <= lo::BIGINT - 1, false)
               WHEN '!' THEN coalesce(width >= hi::BIGINT + 1, false) OR coalesce(width <= lo::BIGINT - 1, false)
               ELSE (lo IS NULL OR width >= lo) AND (hi IS NULL OR width <= hi)
           END AS passes
    FROM (SELECT *, unnest(['>=', '<=', '>', '<', '!', '']) AS op FROM ranges)
    LEFT JOIN (SELECT DISTINCT view_id, site_id, width FROM page_views) USING (site_id)
)
SELECT site_id, bp_name, op, count(width) FILTER (passes) AS n_views,
       min(width) FILTER (passes) AS min_width, max(width) FILTER (passes) AS max_width
FROM tests
GROUP BY ALL
