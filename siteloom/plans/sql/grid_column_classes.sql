WITH ranges AS (
    SELECT * FROM breakpoints WHERE origin = 'style' AND raw_query IS NULL AND coalesce(lo, hi) IS NOT NULL
), suffixes AS (
    SELECT site_id, '' AS suffix FROM sites
    UNION ALL
    SELECT site_id, '-' || bp_name FROM sites JOIN ranges USING (site_id) WHERE bp_name <> ''
), classes AS (
    SELECT 'col-' || i AS stem, 'width' AS property, 100 * i / 12 AS amount FROM generate_series(1, 12) t (i)
    UNION ALL
    SELECT 'off-' || i, 'margin-left', 100 * i / 12 FROM generate_series(1, 12) t (i)
    UNION ALL
    SELECT 'imp', 'order', -1
)
SELECT site_id, stem || suffix AS class_name, property, amount
FROM suffixes, classes
