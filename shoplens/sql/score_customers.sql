WITH log AS (
  SELECT * FROM shop_events UNION SELECT * FROM shop_events_late
), buyers AS (
  SELECT user_id, CAST(max(event_time) AS DATE) AS last_purchase, count(*) AS orders,
    CAST(sum(coalesce(quantity * price, 0)) AS DECIMAL(18, 2)) AS gmv
  FROM log WHERE event_type = 'purchase' AND user_id IS NOT NULL GROUP BY user_id
), dated AS (
  SELECT *, CAST((SELECT CAST(max(event_time) AS DATE) FROM log) - last_purchase AS INTEGER) AS recency_days, count(*) OVER () AS n FROM buyers
)
SELECT user_id, last_purchase, recency_days, orders, gmv,
  1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n AS recency_score,
  1 + 5 * (rank() OVER (ORDER BY orders) - 1) // n AS orders_score,
  1 + 5 * (rank() OVER (ORDER BY gmv) - 1) // n AS gmv_score
FROM dated
