SELECT site_id, if(multiplier = 1, '.row', '.row.gtr-' || (100 * multiplier)::INT) AS selector, multiplier,
       0 + coalesce(gutter_cols, 1.5) * multiplier AS padding_left,
       0 + coalesce(gutter_rows, 0) * multiplier AS padding_top,
       0 - padding_left AS margin_left, 0 - padding_top AS margin_top, 0 - padding_left AS uniform_margin_top
FROM sites, (SELECT unnest([0, 0.25, 0.5, 1, 1.5, 2]::DOUBLE[]) AS multiplier)
