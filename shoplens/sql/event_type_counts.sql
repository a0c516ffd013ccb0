-- Events per day and exact event type, in long form.
SELECT CAST(event_time AS DATE) AS event_date, event_type, count(event_id) AS events
FROM shop_events
GROUP BY CAST(event_time AS DATE), event_type
