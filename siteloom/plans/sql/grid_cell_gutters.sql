WITH grid_rows AS (
    SELECT block_id AS parent_id, regexp_extract_all(class_names, '[^ \t\n\f\r]+') AS tokens,
           coalesce(list_max([n / 100 FOR n IN [0, 25, 50, 150, 200] IF list_contains(tokens, 'gtr-' || n)]), 1)
               AS multiplier,
           list_contains(tokens, 'gtr-uniform') AS is_uniform,
           coalesce(gutter_cols, 1.5) AS across, if(is_uniform, across, coalesce(gutter_rows, 0)) AS down
    FROM layout_blocks LEFT JOIN sites USING (site_id)
    WHERE list_contains(tokens, 'row')
)
SELECT block_id, parent_id, multiplier, is_uniform, across * multiplier AS padding_left,
       down * multiplier AS padding_top, -padding_left AS row_margin_left, -padding_top AS row_margin_top
FROM layout_blocks JOIN grid_rows USING (parent_id)
