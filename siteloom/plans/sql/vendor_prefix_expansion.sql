WITH prefixes (variant_no, prefix) AS (VALUES (0, '-moz-'), (1, '-webkit-'), (2, '-ms-'), (3, '')),
terms AS (
    SELECT coalesce(list(term) FILTER (applies_to = 'property'), []) AS properties,
           coalesce(list(term) FILTER (applies_to = 'value'), []) AS starts
    FROM prefix_terms
), hits AS (
    SELECT *, list_contains(properties, property) AS property_hit,
           [item FOR item IN value_items IF len([s FOR s IN starts IF starts_with(item, s)]) > 0] AS item_hits
    FROM style_decls, terms
    WHERE vendored
)
SELECT decl_id, if(property_hit OR len(item_hits) > 0, variant_no, 0) AS variant_no, prefix,
       if(property_hit, prefix, '') || property AS property,
       [if(list_contains(item_hits, item), prefix, '') || item FOR item IN value_items] AS value_items
FROM hits, prefixes
WHERE property_hit OR len(item_hits) > 0 OR prefix = ''
