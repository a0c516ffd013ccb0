WITH people AS (
  SELECT user_id, province, lower(trim(device, ' ')) AS device,
    row_number() OVER (PARTITION BY user_id ORDER BY province NULLS LAST, lower(trim(device, ' ')) NULLS LAST) AS place
  FROM shop_users
), placed AS (
  SELECT e.*, p.province, p.device FROM shop_events e LEFT JOIN people p ON e.user_id = p.user_id AND p.place = 1
), levels AS (
  SELECT 'province_device' AS level, province, device, * EXCLUDE (province, device) FROM placed
  UNION ALL SELECT 'province', province, NULL, * EXCLUDE (province, device) FROM placed
  UNION ALL SELECT 'device', NULL, device, * EXCLUDE (province, device) FROM placed
  UNION ALL SELECT 'all', NULL, NULL, * EXCLUDE (province, device) FROM placed
)
SELECT level, province, device, count(DISTINCT user_id) AS active_users,
  count(DISTINCT CASE WHEN event_type = 'purchase' THEN user_id END) AS buyers,
  count(CASE WHEN event_type = 'purchase' THEN event_id END) AS orders,
  CAST(sum(CASE WHEN event_type = 'purchase' THEN coalesce(quantity * price, 0) ELSE 0 END) AS DECIMAL(18, 2)) AS gmv
FROM levels GROUP BY level, province, device
