-- Distinct users, sessions, events and GMV per day.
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
SELECT event_date, dau, sessions, events, gmv FROM daily
