-- Exact distinct active users and events per day, week (from Monday) and month.
WITH e AS (
    SELECT user_id, event_id, CAST(event_time AS DATE) AS d FROM shop_events
)
SELECT 'day' AS period, d AS period_start, count(DISTINCT user_id) AS active_users, count(event_id) AS events
FROM e GROUP BY d
UNION ALL
SELECT 'week', CAST(date_trunc('week', d) AS DATE), count(DISTINCT user_id), count(event_id)
FROM e GROUP BY CAST(date_trunc('week', d) AS DATE)
UNION ALL
SELECT 'month', CAST(date_trunc('month', d) AS DATE), count(DISTINCT user_id), count(event_id)
FROM e GROUP BY CAST(date_trunc('month', d) AS DATE)
