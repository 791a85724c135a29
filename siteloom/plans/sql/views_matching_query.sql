SELECT DISTINCT view_id, site_id, path, width
FROM page_views JOIN breakpoints USING (site_id)
WHERE origin = 'style' AND bp_name = 'small' AND raw_query IS NULL AND coalesce(lo, hi) IS NOT NULL
  AND width <= coalesce(hi, width)
