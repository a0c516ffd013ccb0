WITH log AS (
  SELECT * FROM shop_events UNION ALL SELECT * FROM shop_events_late
), added AS (
  SELECT user_id, item_id, max(event_time) AS last_added FROM log
  WHERE event_type = 'add_cart' AND user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY user_id, item_id
)
SELECT user_id, item_id, last_added,
  CAST((SELECT CAST(max(event_time) AS DATE) FROM log) - CAST(last_added AS DATE) AS INTEGER) AS days_waiting
FROM added a
WHERE NOT EXISTS (
  SELECT 1 FROM log p WHERE p.event_type = 'purchase' AND p.user_id = a.user_id AND p.item_id = a.item_id AND p.event_time >= a.last_added)
