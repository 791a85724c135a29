SELECT decl_id,
       CASE WHEN token_value IS NOT NULL THEN 'value' WHEN names IS NOT NULL THEN 'map' ELSE 'missing' END AS outcome,
       token_value, list_sort(names) AS map_keys
FROM (
    SELECT decl_id, if(token_path[1] IS NULL, token_path[2:], token_path) AS keys,
           if(len(keys) = 2, theme[keys[1]][keys[2]], NULL) AS token_value,
           CASE len(keys) WHEN 0 THEN map_keys(theme) WHEN 1 THEN map_keys(theme[keys[1]]) END AS names
    FROM style_decls LEFT JOIN sites USING (site_id)
    WHERE token_path IS NOT NULL
)
