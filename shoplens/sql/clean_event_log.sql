WITH spelled AS (
  SELECT DISTINCT
    nullif(trim(event_id, ' '), '') AS event_id, event_time, CAST(event_time AS DATE) AS event_date,
    nullif(trim(session_id, ' '), '') AS session_id, nullif(trim(user_id, ' '), '') AS user_id, nullif(trim(item_id, ' '), '') AS item_id,
    CASE WHEN lower(trim(event_type, ' ')) IN ('impression', 'click', 'add_cart', 'purchase') THEN lower(trim(event_type, ' ')) ELSE trim(event_type, ' ') END AS event_type,
    quantity, price
  FROM (SELECT * FROM shop_events UNION ALL SELECT * FROM shop_events_late)
), repeated AS (
  SELECT event_id FROM spelled WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
)
SELECT s.*,
  CAST(CASE WHEN event_type = 'purchase' THEN coalesce(quantity * price, 0) ELSE 0 END AS DECIMAL(18, 2)) AS gmv,
  CASE
    WHEN event_id IS NULL OR user_id IS NULL OR item_id IS NULL THEN 'missing_id'
    WHEN event_type NOT IN ('impression', 'click', 'add_cart', 'purchase') THEN 'unknown_type'
    WHEN event_type = 'purchase' AND (quantity IS NULL OR price IS NULL) THEN 'missing_value'
    WHEN event_id IN (SELECT event_id FROM repeated) THEN 'conflicting_id'
  END AS reason
FROM spelled s
