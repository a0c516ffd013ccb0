-- Rows written per mart file.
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
, top100 AS (SELECT * FROM item_sales ORDER BY gmv DESC, item_id ASC NULLS LAST, item_name ASC NULLS LAST, category ASC NULLS LAST LIMIT 100),
activity AS (
    SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d FROM shop_events WHERE user_id IS NOT NULL
),
first_seen AS (SELECT user_id, min(d) AS cohort_date FROM activity GROUP BY user_id),
sizes AS (SELECT cohort_date, count(*) AS cohort_users FROM first_seen GROUP BY cohort_date),
offsets AS (
    SELECT a.user_id, f.cohort_date, CAST(date_diff('day', f.cohort_date, a.d) AS INTEGER) AS days_after
    FROM activity a JOIN first_seen f ON a.user_id = f.user_id
),
retained AS (
    SELECT cohort_date, days_after, count(DISTINCT user_id) AS retained_users
    FROM offsets WHERE days_after IN (0, 1, 7, 14, 30) GROUP BY cohort_date, days_after
),
retention AS (
    SELECT r.cohort_date, r.days_after, r.retained_users, s.cohort_users,
           CAST(CAST(coalesce((CAST(r.retained_users AS HUGEINT) * 20000 + s.cohort_users) // nullif(2 * s.cohort_users, 0), 0) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) AS retention_rate
    FROM retained r JOIN sizes s ON r.cohort_date = s.cohort_date
)

SELECT 'daily_overview' AS mart, count(*) AS row_count FROM daily
UNION ALL
SELECT 'category_sales' AS mart, count(*) AS row_count FROM category_sales
UNION ALL
SELECT 'top_items' AS mart, count(*) AS row_count FROM top100
UNION ALL
SELECT 'retention' AS mart, count(*) AS row_count FROM retention
