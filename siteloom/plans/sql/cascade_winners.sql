WITH ranges AS (
    SELECT * FROM breakpoints WHERE origin = 'style' AND raw_query IS NULL AND coalesce(lo, hi) IS NOT NULL
), queries AS (
    SELECT *, regexp_extract(query, '^(>=|<=|>|<|!)?', 1) AS op, regexp_replace(query, '^(>=|<=|>|<|!)', '') AS bp_name
    FROM (
        SELECT decl_id, site_id, unnest(queries) AS query, generate_subscripts(queries, 1) - 1 AS query_no
        FROM style_decls
    )
), widths AS (
    SELECT unnest([400, 700, 1000, 1500, 2000]) AS width
), failures AS (
    SELECT decl_id, width
    FROM queries LEFT JOIN ranges USING (site_id, bp_name), widths
    WHERE origin IS NULL OR NOT CASE op
        WHEN '>=' THEN lo IS NULL OR width >= lo
        WHEN '<=' THEN hi IS NULL OR width <= hi
        WHEN '>' THEN coalesce(width >= hi::BIGINT + 1, false)
        WHEN '<' THEN coalesce(width <= lo::BIGINT - 1, false)
        WHEN '!' THEN coalesce(width >= hi::BIGINT + 1, false) OR coalesce(width <= lo::BIGINT - 1, false)
        ELSE (lo IS NULL OR width >= lo) AND (hi IS NULL OR width <= hi)
    END
)
SELECT site_id, selector, property, width, max(decl_id) AS decl_id, count(*) - 1 AS n_overridden
FROM (SELECT * FROM style_decls, widths WHERE keyframes IS NULL) ANTI JOIN failures USING (decl_id, width)
GROUP BY site_id, selector, property, width
