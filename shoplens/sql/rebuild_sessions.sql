WITH log AS (
  SELECT * FROM shop_events UNION SELECT * FROM shop_events_late
), marked AS (
  SELECT *, CASE WHEN event_time - lag(event_time) OVER u <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM log WHERE user_id IS NOT NULL
  WINDOW u AS (PARTITION BY user_id ORDER BY event_time)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS visit FROM marked
)
SELECT user_id, min(event_time) AS visit_start, max(event_time) AS visit_end, count(*) AS events,
  count(DISTINCT item_id) AS items, count(DISTINCT session_id) AS logged_sessions,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
  CAST(coalesce(sum(quantity * price) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(18, 2)) AS gmv
FROM numbered GROUP BY user_id, visit
