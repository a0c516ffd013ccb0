-- Buyers by the number of distinct days on which they purchased.
WITH per_user AS (
    SELECT user_id, count(DISTINCT CAST(event_time AS DATE)) AS purchase_days
    FROM shop_events
    WHERE event_type = 'purchase' AND user_id IS NOT NULL
    GROUP BY user_id
)
SELECT CAST(purchase_days AS INTEGER) AS purchase_days, count(*) AS buyers
FROM per_user GROUP BY purchase_days
