WITH ranges AS (
    SELECT * FROM breakpoints WHERE origin = 'style' AND raw_query IS NULL AND coalesce(lo, hi) IS NOT NULL
), queries AS (
    SELECT *, regexp_extract(query, '^(>=|<=|>|<|!)?', 1) AS op, regexp_replace(query, '^(>=|<=|>|<|!)', '') AS bp_name
    FROM (
        SELECT decl_id, site_id, unnest(queries) AS query, generate_subscripts(queries, 1) - 1 AS query_no
        FROM style_decls
    )
), tests AS (
    SELECT decl_id, site_id, view_id, bool_and(origin IS NOT NULL) AS known,
           bool_and(CASE op
               WHEN '>=' THEN lo IS NULL OR width >= lo
               WHEN '<=' THEN hi IS NULL OR width <= hi
               WHEN '>' THEN coalesce(width >= hi::BIGINT + 1, false)
               WHEN '<' THEN coalesce(width <= lo::BIGINT - 1, false)
               WHEN '!' THEN coalesce(width >= hi::BIGINT + 1, false) OR coalesce(width <= lo::BIGINT - 1, false)
               ELSE (lo IS NULL OR width >= lo) AND (hi IS NULL OR width <= hi)
           END) AS passes
    FROM queries
    LEFT JOIN ranges USING (site_id, bp_name)
    LEFT JOIN (SELECT * FROM page_views WHERE width IS NOT NULL) USING (site_id)
    GROUP BY ALL
)
SELECT decl_id, site_id, if(known, count(view_id) FILTER (passes), NULL) AS n_views,
       n_views / nullif(count(view_id), 0) AS share
FROM tests
GROUP BY decl_id, site_id, known
