-- Events and distinct users by ISO weekday (1 = Monday) and hour of the day.
SELECT CAST(isodow(event_time) AS INTEGER) AS weekday, CAST(hour(event_time) AS INTEGER) AS hour,
       count(event_id) AS events, count(DISTINCT user_id) AS users
FROM shop_events
GROUP BY isodow(event_time), hour(event_time)
