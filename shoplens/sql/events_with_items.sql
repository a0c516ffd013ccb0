-- Events left-joined to every catalogue row with the same item id.
WITH prepared AS (
    SELECT event_id, event_time, CAST(event_time AS DATE) AS event_date, session_id, user_id, item_id,
           event_type, quantity, price,
           CASE WHEN event_type = 'purchase'
                THEN coalesce(CAST(quantity * price AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2)))
                ELSE CAST(0 AS DECIMAL(18,2)) END AS gmv
    FROM shop_events
)
SELECT p.event_id, p.event_time, p.event_date, p.session_id, p.user_id, p.item_id, p.event_type, p.quantity, p.price, i.item_name, i.category
FROM prepared p LEFT JOIN shop_items i ON p.item_id = i.item_id
