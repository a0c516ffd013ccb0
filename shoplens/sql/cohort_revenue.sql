-- Revenue curve of each first-activity cohort by days since its first day.
WITH per_day AS (
    SELECT user_id, CAST(event_time AS DATE) AS d,
           sum(CASE WHEN event_type = 'purchase'
                    THEN coalesce(CAST(quantity * price AS DECIMAL(18,2)), 0) ELSE 0 END) AS gmv,
           max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS bought
    FROM shop_events WHERE user_id IS NOT NULL
    GROUP BY user_id, CAST(event_time AS DATE)
),
first_seen AS (SELECT user_id, min(d) AS cohort_date FROM per_day GROUP BY user_id),
curve AS (
    SELECT f.cohort_date, CAST(date_diff('day', f.cohort_date, p.d) AS INTEGER) AS days_after,
           count(*) AS active_users, CAST(sum(p.bought) AS BIGINT) AS buyers, sum(p.gmv) AS gmv
    FROM per_day p JOIN first_seen f ON p.user_id = f.user_id
    GROUP BY 1, 2
),
cum AS (
    SELECT *, sum(gmv) OVER (PARTITION BY cohort_date ORDER BY days_after
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_gmv,
           max(CASE WHEN days_after = 0 THEN active_users END) OVER (PARTITION BY cohort_date) AS cohort_users
    FROM curve
)
SELECT cohort_date, days_after, active_users, buyers, CAST(gmv AS DECIMAL(18,2)) AS gmv,
       CAST(cumulative_gmv AS DECIMAL(18,2)) AS cumulative_gmv, cohort_users,
       CAST(CAST(coalesce((CAST(cumulative_gmv * 100 AS HUGEINT) * 200 + cohort_users) // nullif(2 * cohort_users, 0), 0) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) AS gmv_per_cohort_user
FROM cum
