WITH touches AS (
    SELECT *, count(*) FILTER (kind = 'touchstart') OVER (PARTITION BY view_id ORDER BY ts, event_id) AS gesture
    FROM (SELECT DISTINCT * FROM ui_events WHERE area = 'panel' AND kind IN ('touchstart', 'touchmove'))
), moves AS (
    SELECT s.event_id AS start_event, s.view_id, panel.side AS side, m.event_id, m.ts, s.x - m.x AS dx, s.y - m.y AS dy,
           CASE side WHEN 'left' THEN dx > 50 AND abs(dy) < 20 WHEN 'right' THEN dx < -50 AND abs(dy) < 20
                     WHEN 'top' THEN dy > 50 AND abs(dx) < 20 WHEN 'bottom' THEN dy < -50 AND abs(dx) < 20 END AS swipes
    FROM touches s
    LEFT JOIN sites ON sites.site_id = s.site_id
    LEFT JOIN touches m ON m.view_id = s.view_id AND m.gesture = s.gesture AND m.kind = 'touchmove'
    WHERE s.kind = 'touchstart'
)
SELECT start_event, view_id, side, count(event_id) AS n_moves,
       first(event_id ORDER BY ts, event_id) FILTER (swipes) AS swipe_event,
       first(dx ORDER BY ts, event_id) FILTER (swipes) AS dx,
       first(dy ORDER BY ts, event_id) FILTER (swipes) AS dy
FROM moves
GROUP BY start_event, view_id, side
