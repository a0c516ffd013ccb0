WITH log AS (
  SELECT DISTINCT user_id, item_id, event_type, event_time FROM (SELECT * FROM shop_events UNION ALL SELECT * FROM shop_events_late)
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL
), seen AS (
  SELECT user_id, item_id, event_time AS t0 FROM log WHERE event_type = 'impression'
), clicked AS (
  SELECT s.user_id, s.item_id, t0, min(event_time) AS t FROM seen s JOIN log l
    ON l.user_id = s.user_id AND l.item_id = s.item_id AND event_type = 'click' AND event_time BETWEEN t0 AND t0 + INTERVAL 168 HOUR GROUP BY ALL
), added AS (
  SELECT s.user_id, s.item_id, t0, min(event_time) AS t FROM clicked s JOIN log l
    ON l.user_id = s.user_id AND l.item_id = s.item_id AND event_type = 'add_cart' AND event_time BETWEEN s.t AND t0 + INTERVAL 168 HOUR GROUP BY ALL
), bought AS (
  SELECT s.user_id, s.item_id, t0, min(event_time) AS t FROM added s JOIN log l
    ON l.user_id = s.user_id AND l.item_id = s.item_id AND event_type = 'purchase' AND event_time BETWEEN s.t AND t0 + INTERVAL 168 HOUR GROUP BY ALL
), steps AS (
  SELECT item_id, user_id, 1 AS step FROM seen UNION SELECT item_id, user_id, 2 FROM clicked
  UNION SELECT item_id, user_id, 3 FROM added UNION SELECT item_id, user_id, 4 FROM bought
), counts AS (
  SELECT item_id, count(*) FILTER (WHERE step = 1) AS seen, count(*) FILTER (WHERE step = 2) AS clicked,
    count(*) FILTER (WHERE step = 3) AS added, count(*) FILTER (WHERE step = 4) AS bought
  FROM steps GROUP BY item_id
)
SELECT *,
  CASE WHEN seen = 0 THEN 0 ELSE CAST((20000 * clicked + seen) // (2 * seen) AS DECIMAL(14, 0)) / 10000 END::DECIMAL(10, 4) AS ctr,
  CASE WHEN clicked = 0 THEN 0 ELSE CAST((20000 * added + clicked) // (2 * clicked) AS DECIMAL(14, 0)) / 10000 END::DECIMAL(10, 4) AS cart_rate,
  CASE WHEN clicked = 0 THEN 0 ELSE CAST((20000 * bought + clicked) // (2 * clicked) AS DECIMAL(14, 0)) / 10000 END::DECIMAL(10, 4) AS cvr
FROM counts
