-- Event ids delivered more than once across both deliveries.
WITH all_rows AS (
    SELECT *, 0 AS late FROM shop_events
    UNION ALL
    SELECT *, 1 AS late FROM shop_events_late
),
variants AS (
    SELECT event_id, count(*) AS variants
    FROM (SELECT DISTINCT event_id, event_time, event_date, session_id, user_id, item_id, event_type, quantity, price
          FROM all_rows WHERE event_id IS NOT NULL)
    GROUP BY event_id
)
SELECT a.event_id, count(*) AS copies, CAST(sum(a.late) AS BIGINT) AS in_late, v.variants
FROM all_rows a JOIN variants v ON a.event_id = v.event_id
GROUP BY a.event_id, v.variants HAVING count(*) > 1
