-- Distinct (user, day) pairs.
SELECT DISTINCT user_id, CAST(event_time AS DATE) AS event_date FROM shop_events WHERE user_id IS NOT NULL
