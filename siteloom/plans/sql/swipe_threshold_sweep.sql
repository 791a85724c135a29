WITH touches AS (
    SELECT *, count(*) FILTER (kind = 'touchstart') OVER (PARTITION BY view_id ORDER BY ts, event_id) AS gesture
    FROM (SELECT DISTINCT * FROM ui_events WHERE area = 'panel' AND kind IN ('touchstart', 'touchmove'))
), moves AS (
    SELECT s.event_id AS start_event, s.x - m.x AS dx, s.y - m.y AS dy
    FROM touches s JOIN touches m USING (view_id, gesture)
    WHERE s.kind = 'touchstart' AND m.kind = 'touchmove'
), settings AS (
    FROM (SELECT unnest(['left', 'right', 'top', 'bottom']) AS side),
         (SELECT unnest([25, 50, 100]) AS delta), (SELECT unnest([10, 20, 40]) AS boundary)
)
SELECT side, delta, boundary, count(DISTINCT start_event) AS n_swipes,
       n_swipes / nullif((SELECT count(*) FROM touches WHERE kind = 'touchstart'), 0) AS share
FROM settings LEFT JOIN moves ON CASE side
    WHEN 'left' THEN dx > delta AND abs(dy) < boundary WHEN 'right' THEN dx < -delta AND abs(dy) < boundary
    WHEN 'top' THEN dy > delta AND abs(dx) < boundary WHEN 'bottom' THEN dy < -delta AND abs(dx) < boundary END
GROUP BY side, delta, boundary
