WITH log AS (
  SELECT * FROM shop_events UNION ALL SELECT * FROM shop_events_late
), carts AS (
  SELECT DISTINCT user_id, item_id, event_time AS added FROM log WHERE event_type = 'add_cart' AND user_id IS NOT NULL AND item_id IS NOT NULL
)
SELECT user_id, item_id, added, added + INTERVAL 24 HOUR AS due FROM carts c
WHERE added + INTERVAL 24 HOUR <= (SELECT max(event_time) FROM log)
  AND NOT EXISTS (
    SELECT 1 FROM log l WHERE l.user_id = c.user_id AND l.item_id = c.item_id AND l.event_time <= added + INTERVAL 24 HOUR
      AND (l.event_type = 'add_cart' AND l.event_time > added OR l.event_type = 'purchase' AND l.event_time >= added))
