-- Users per first day.
WITH first_seen AS (SELECT user_id, min(CAST(event_time AS DATE)) AS cohort_date FROM shop_events WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT cohort_date, count(*) AS cohort_users FROM first_seen GROUP BY cohort_date
