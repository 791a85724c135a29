WITH prefixes (variant_no, prefix) AS (VALUES (0, '-moz-'), (1, '-webkit-'), (2, '-ms-'), (3, '')),
queries AS (
    SELECT *, regexp_extract(query, '^(>=|<=|>|<|!)?', 1) AS op, regexp_replace(query, '^(>=|<=|>|<|!)', '') AS bp_name
    FROM (
        SELECT decl_id, site_id, unnest(queries) AS query, generate_subscripts(queries, 1) - 1 AS query_no
        FROM style_decls
    )
), unknown AS (
    SELECT decl_id FROM queries ANTI JOIN (SELECT * FROM breakpoints WHERE origin = 'style') USING (site_id, bp_name)
), terms AS (
    SELECT coalesce(list(term) FILTER (applies_to = 'property'), []) AS properties,
           coalesce(list(term) FILTER (applies_to = 'value'), []) AS starts
    FROM prefix_terms
), valued AS (
    SELECT *, if(token_path[1] IS NULL, token_path[2:], token_path) AS keys,
           CASE WHEN token_path IS NULL THEN value_items WHEN len(keys) = 2 THEN [theme[keys[1]][keys[2]]] END AS given
    FROM style_decls ANTI JOIN unknown USING (decl_id) LEFT JOIN sites USING (site_id)
), hits AS (
    SELECT *, [item FOR item IN given IF item IS NOT NULL] AS items,
           list_contains(properties, property) AS property_hit,
           [item FOR item IN given IF len([s FOR s IN starts IF starts_with(item, s)]) > 0] AS item_hits
    FROM valued, terms
)
SELECT decl_id, row_number() OVER (PARTITION BY decl_id ORDER BY rule.variant_no, line.variant_no)::INT AS line_no,
       site_id, '@' || rule.prefix || 'keyframes ' || keyframes AS at_rule,
       if(property_hit, line.prefix, '') || property || ': '
           || array_to_string([if(list_contains(item_hits, item), line.prefix, '') || item FOR item IN items], ', ')
           || ';' AS css
FROM hits, prefixes rule, prefixes line
WHERE len(items) > 0 AND (keyframes IS NOT NULL OR rule.prefix = '')
  AND (vendored AND (property_hit OR len(item_hits) > 0) OR line.prefix = '')
