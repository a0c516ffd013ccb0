-- Active users per day split into first-day and returning users.
WITH activity AS (
    SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d FROM shop_events WHERE user_id IS NOT NULL
),
first_seen AS (SELECT user_id, min(d) AS first_date FROM activity GROUP BY user_id),
daily AS (
    SELECT a.d AS event_date, count(*) AS dau, count(CASE WHEN a.d = f.first_date THEN 1 END) AS new_users
    FROM activity a JOIN first_seen f ON a.user_id = f.user_id
    GROUP BY a.d
)
SELECT event_date, dau, new_users, dau - new_users AS returning_users,
       CAST(CAST(coalesce((CAST(new_users AS HUGEINT) * 20000 + dau) // nullif(2 * dau, 0), 0) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) AS new_user_share
FROM daily
