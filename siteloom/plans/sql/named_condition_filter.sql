WITH terms AS (
    SELECT site_id, bp_name, media, unnest(string_split(media, ' and ')) AS term
    FROM (
        SELECT *, if(starts_with(raw_query, '('), 'screen and ', '') || raw_query AS media
        FROM breakpoints WHERE origin = 'style' AND raw_query IS NOT NULL
    )
), sized AS (
    SELECT *, try_cast(regexp_extract(term, '^\((?:min|max)-(?:width|height): ([0-9]+)px\)$', 1) AS DOUBLE) AS px
    FROM terms
)
SELECT view_id, bp_name, site_id, media
FROM page_views JOIN sized USING (site_id)
GROUP BY ALL
HAVING bool_and(CASE
    WHEN term IN ('screen', 'all') THEN true
    WHEN term = '(orientation: portrait)' THEN height >= width
    WHEN term = '(orientation: landscape)' THEN width > height
    WHEN starts_with(term, '(min-width') THEN width >= px
    WHEN starts_with(term, '(max-width') THEN width <= px
    WHEN starts_with(term, '(min-height') THEN height >= px
    WHEN starts_with(term, '(max-height') THEN height <= px
END IS true)
