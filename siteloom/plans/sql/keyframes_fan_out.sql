WITH prefixes (variant_no, prefix) AS (VALUES (0, '-moz-'), (1, '-webkit-'), (2, '-ms-'), (3, ''))
SELECT site_id, keyframes, variant_no, '@' || prefix || 'keyframes ' || keyframes AS at_rule,
       list(selector || ' { ' || property || ': ' || coalesce(array_to_string(value_items, ', '), '') || '; }'
            ORDER BY decl_id) AS stops
FROM style_decls, prefixes
WHERE keyframes IS NOT NULL
GROUP BY ALL
