WITH signals AS (
    SELECT DISTINCT event_id, view_id, ts, if(area = 'toggle', 'toggle', 'hide') AS action
    FROM ui_events
    WHERE kind = 'click' AND area IN ('toggle', 'body') OR kind = 'touchend' AND area = 'body'
), stretches AS (
    SELECT *, count(*) FILTER (action = 'hide') OVER (PARTITION BY view_id ORDER BY ts, event_id) AS stretch
    FROM signals
), states AS (
    SELECT *, count(*) FILTER (action = 'toggle') OVER since_hide % 2 = 1 AS visible
    FROM stretches
    WINDOW since_hide AS (PARTITION BY view_id, stretch ORDER BY ts, event_id)
)
SELECT event_id, view_id, action, visible,
       visible <> lag(visible, 1, false) OVER (PARTITION BY view_id ORDER BY ts, event_id) AS changed
FROM states
