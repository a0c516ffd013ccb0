-- First day of each user.
SELECT user_id, min(CAST(event_time AS DATE)) AS cohort_date FROM shop_events WHERE user_id IS NOT NULL GROUP BY user_id
