-- GMV totals of the daily, category and item marts against the purchases.
WITH prepared AS (
    SELECT event_id, event_time, CAST(event_time AS DATE) AS event_date, session_id, user_id, item_id,
           event_type, quantity, price,
           CASE WHEN event_type = 'purchase'
                THEN coalesce(CAST(quantity * price AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2)))
                ELSE CAST(0 AS DECIMAL(18,2)) END AS gmv
    FROM shop_events
),
daily_base AS (
    SELECT event_date AS event_date,
           count(DISTINCT user_id) AS dau,
           count(DISTINCT session_id) AS sessions,
           count(event_id) AS events,
           CAST(coalesce(sum(gmv), 0) AS DECIMAL(18,2)) AS gmv,
           count(CASE WHEN event_type = 'impression' THEN event_id END) AS impression,
           count(CASE WHEN event_type = 'click' THEN event_id END) AS click,
           count(CASE WHEN event_type = 'add_cart' THEN event_id END) AS add_cart,
           count(CASE WHEN event_type = 'purchase' THEN event_id END) AS purchase
    FROM prepared
    GROUP BY event_date
),
daily AS (
    SELECT event_date, dau, sessions, events, gmv, impression, click, add_cart, purchase,
           CAST(CAST(coalesce((CAST(click AS HUGEINT) * 20000 + impression) // nullif(2 * impression, 0), 0) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) AS ctr,
           CAST(CAST(coalesce((CAST(add_cart AS HUGEINT) * 20000 + click) // nullif(2 * click, 0), 0) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) AS cart_rate,
           CAST(CAST(coalesce((CAST(purchase AS HUGEINT) * 20000 + click) // nullif(2 * click, 0), 0) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) AS cvr,
           CAST(CAST(coalesce((CAST(gmv * 100 AS HUGEINT) * 200 + dau) // nullif(2 * dau, 0), 0) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) AS arpu
    FROM daily_base
)
,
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
,
t AS (
    SELECT (SELECT sum(gmv) FROM daily) AS daily_gmv,
           (SELECT sum(gmv) FROM category_sales) AS category_gmv,
           (SELECT sum(gmv) FROM item_sales) AS item_gmv,
           (SELECT coalesce(sum(gmv), 0) FROM prepared WHERE event_type = 'purchase') AS purchase_gmv,
           (SELECT count(event_id) FROM prepared WHERE event_type = 'purchase') AS orders,
           (SELECT sum(purchase) FROM daily) AS purchase
)
SELECT CAST(coalesce(daily_gmv, 0) AS DECIMAL(18,2)) AS daily_gmv, CAST(coalesce(category_gmv, 0) AS DECIMAL(18,2)) AS category_gmv,
       CAST(coalesce(item_gmv, 0) AS DECIMAL(18,2)) AS item_gmv, CAST(purchase_gmv AS DECIMAL(18,2)) AS purchase_gmv,
       CAST(orders AS BIGINT) AS orders, CAST(coalesce(purchase, 0) AS BIGINT) AS purchase,
       CAST(coalesce(category_gmv, 0) - purchase_gmv AS DECIMAL(18,2)) AS fanout_gmv,
       (coalesce(daily_gmv, 0) = purchase_gmv AND orders = coalesce(purchase, 0)) AS balanced
FROM t
