-- Distinct users of each day, and of the 7 and 30 days that end with it.
WITH
activity AS (
    SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d
    FROM (SELECT user_id, event_time FROM shop_events UNION ALL SELECT user_id, event_time FROM shop_events_late)
    WHERE user_id IS NOT NULL
),
dates AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS event_date FROM activity),
counted AS (
    SELECT event_date,
           count(DISTINCT user_id) FILTER (WHERE d = event_date) AS daily_users,
           count(DISTINCT user_id) FILTER (WHERE d > event_date - 7) AS weekly_users,
           count(DISTINCT user_id) AS monthly_users
    FROM dates JOIN activity ON d <= event_date AND d > event_date - 30
    GROUP BY event_date
)
SELECT *, CAST(CAST((CAST(daily_users AS HUGEINT) * 20000 + monthly_users) // (2 * monthly_users) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) AS stickiness
FROM counted
