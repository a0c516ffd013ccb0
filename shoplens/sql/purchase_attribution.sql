WITH log AS (
  SELECT * FROM shop_events UNION SELECT * FROM shop_events_late
), bought AS (
  SELECT *, row_number() OVER () AS row FROM log WHERE event_type = 'purchase'
), matched AS (
  SELECT b.*, c.event_id AS click_id, c.event_time AS click_time, c.session_id AS click_session_id,
    row_number() OVER (PARTITION BY b.row ORDER BY c.event_time DESC NULLS LAST, c.event_id DESC NULLS LAST, c.session_id DESC NULLS LAST) AS place
  FROM bought b LEFT JOIN log c
    ON c.event_type = 'click' AND c.user_id = b.user_id AND c.item_id = b.item_id AND c.event_time <= b.event_time
)
SELECT event_id, event_time, user_id, item_id, CAST(coalesce(quantity * price, 0) AS DECIMAL(18, 2)) AS gmv,
  click_id, click_time, click_session_id, date_diff('second', click_time, event_time) AS seconds_to_purchase
FROM matched WHERE place = 1
