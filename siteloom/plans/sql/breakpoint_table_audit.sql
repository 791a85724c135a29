WITH listed AS (
    SELECT *, coalesce(lo, '-infinity'::DOUBLE) AS low, coalesce(hi, 'infinity'::DOUBLE) AS high,
           CASE WHEN lo IS NULL AND hi IS NULL THEN 'unbounded' WHEN lo > hi THEN 'inverted' ELSE 'valid' END AS status
    FROM breakpoints WHERE raw_query IS NULL
), compared AS (
    SELECT a.site_id, a.origin, a.bp_name, a.status,
           list(b.bp_name ORDER BY b.bp_name)
               FILTER (b.bp_name <> a.bp_name AND b.low <= a.high AND a.low <= b.high) AS others,
           min(greatest(a.low - 1 - b.high, 0)) FILTER (b.low < a.low) AS gap
    FROM listed a LEFT JOIN listed b ON b.site_id = a.site_id AND b.origin = a.origin AND b.status = 'valid'
    GROUP BY ALL
)
SELECT site_id, origin, bp_name, status, if(status = 'valid', coalesce(others, []), NULL) AS overlapping,
       if(status = 'valid', gap::BIGINT, NULL) AS gap_below
FROM compared
