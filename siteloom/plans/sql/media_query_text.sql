WITH queries AS (
    SELECT *, regexp_extract(query, '^(>=|<=|>|<|!)?', 1) AS op, regexp_replace(query, '^(>=|<=|>|<|!)', '') AS bp_name
    FROM (
        SELECT decl_id, site_id, unnest(queries) AS query, generate_subscripts(queries, 1) - 1 AS query_no
        FROM style_decls
    )
), named AS (
    SELECT *, 'screen and (max-width: ' || (lo::BIGINT - 1) || 'px)' AS below,
           'screen and (min-width: ' || (hi::BIGINT + 1) || 'px)' AS above,
           coalesce(' and (min-width: ' || lo || 'px)', '') AS from_lo,
           coalesce(' and (max-width: ' || hi || 'px)', '') AS to_hi
    FROM breakpoints WHERE origin = 'style'
)
SELECT decl_id, query_no::INT AS query_no,
       CASE WHEN raw_query IS NOT NULL THEN if(starts_with(raw_query, '('), 'screen and ', '') || raw_query
            WHEN lo IS NULL AND hi IS NULL THEN NULL
            WHEN op = '>=' THEN 'screen' || from_lo
            WHEN op = '<=' THEN 'screen' || to_hi
            WHEN op = '>' THEN coalesce(above, 'screen and (max-width: -1px)')
            WHEN op = '<' THEN coalesce(below, 'screen and (max-width: -1px)')
            WHEN op = '!' THEN concat_ws(', ', below, above)
            ELSE 'screen' || from_lo || to_hi END AS media
FROM queries LEFT JOIN named USING (site_id, bp_name)
