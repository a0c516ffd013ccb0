-- Newest 100 retention rows.
WITH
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
SELECT * FROM retention ORDER BY cohort_date DESC, days_after ASC LIMIT 100
