-- Sessions per day of their first event, and how many reached each funnel step.
WITH s AS (
    SELECT session_id, min(event_time) AS first_time,
           max(CASE WHEN event_type = 'impression' THEN 1 ELSE 0 END) AS impression,
           max(CASE WHEN event_type = 'click' THEN 1 ELSE 0 END) AS click,
           max(CASE WHEN event_type = 'add_cart' THEN 1 ELSE 0 END) AS add_cart,
           max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS purchase
    FROM shop_events WHERE session_id IS NOT NULL GROUP BY session_id
),
d AS (
    SELECT CAST(first_time AS DATE) AS event_date, count(*) AS sessions,
           CAST(sum(impression) AS BIGINT) AS impression_sessions, CAST(sum(click) AS BIGINT) AS click_sessions,
           CAST(sum(add_cart) AS BIGINT) AS add_cart_sessions, CAST(sum(purchase) AS BIGINT) AS purchase_sessions
    FROM s GROUP BY CAST(first_time AS DATE)
)
SELECT event_date, sessions, impression_sessions, click_sessions, add_cart_sessions, purchase_sessions,
       CAST(CAST(coalesce((CAST(click_sessions AS HUGEINT) * 20000 + sessions) // nullif(2 * sessions, 0), 0) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) AS click_rate,
       CAST(CAST(coalesce((CAST(add_cart_sessions AS HUGEINT) * 20000 + sessions) // nullif(2 * sessions, 0), 0) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) AS cart_rate,
       CAST(CAST(coalesce((CAST(purchase_sessions AS HUGEINT) * 20000 + sessions) // nullif(2 * sessions, 0), 0) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) AS purchase_rate
FROM d
