-- Sales per day and category, unmatched purchases under NULL.
WITH prepared AS (
    SELECT event_id, event_time, CAST(event_time AS DATE) AS event_date, session_id, user_id, item_id,
           event_type, quantity, price,
           CASE WHEN event_type = 'purchase'
                THEN coalesce(CAST(quantity * price AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2)))
                ELSE CAST(0 AS DECIMAL(18,2)) END AS gmv
    FROM shop_events
),
bought AS (
    SELECT p.*, i.item_name, i.category
    FROM prepared p LEFT JOIN shop_items i ON p.item_id = i.item_id
    WHERE p.event_type = 'purchase'
),
category_sales AS (
    SELECT event_date, category, orders, buyers, units, gmv, CAST(CAST(coalesce((CAST(gmv * 100 AS HUGEINT) * 200 + orders) // nullif(2 * orders, 0), 0) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) AS avg_order_value
    FROM (SELECT event_date, category, count(event_id) AS orders,
           count(DISTINCT user_id) AS buyers,
           CAST(coalesce(sum(coalesce(quantity, 0)), 0) AS BIGINT) AS units,
           CAST(coalesce(sum(gmv), 0) AS DECIMAL(18,2)) AS gmv FROM bought GROUP BY event_date, category)
),
item_sales AS (
    SELECT item_id, item_name, category, orders, buyers, units, gmv, CAST(CAST(coalesce((CAST(gmv * 100 AS HUGEINT) * 200 + orders) // nullif(2 * orders, 0), 0) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) AS avg_order_value
    FROM (SELECT item_id, item_name, category, count(event_id) AS orders,
           count(DISTINCT user_id) AS buyers,
           CAST(coalesce(sum(coalesce(quantity, 0)), 0) AS BIGINT) AS units,
           CAST(coalesce(sum(gmv), 0) AS DECIMAL(18,2)) AS gmv FROM bought GROUP BY item_id, item_name, category)
)
SELECT * FROM category_sales
