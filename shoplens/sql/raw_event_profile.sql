-- Validation report on the raw event delivery.
SELECT 'null_event_id' AS "check", count(*) AS rows FROM shop_events WHERE event_id IS NULL
UNION ALL SELECT 'null_user_id', count(*) FROM shop_events WHERE user_id IS NULL
UNION ALL SELECT 'null_session_id', count(*) FROM shop_events WHERE session_id IS NULL
UNION ALL SELECT 'null_item_id', count(*) FROM shop_events WHERE item_id IS NULL
UNION ALL SELECT 'null_quantity', count(*) FROM shop_events WHERE quantity IS NULL
UNION ALL SELECT 'null_price', count(*) FROM shop_events WHERE price IS NULL
UNION ALL SELECT 'null_event_date', count(*) FROM shop_events WHERE event_date IS NULL
UNION ALL SELECT 'unknown_type', count(*) FROM shop_events
    WHERE event_type IS NULL OR event_type NOT IN ('impression', 'click', 'add_cart', 'purchase')
UNION ALL SELECT 'date_mismatch', count(*) FROM shop_events
    WHERE event_date IS NOT NULL AND event_date <> CAST(event_time AS DATE)
UNION ALL SELECT 'orphan_item', count(*) FROM shop_events e
    WHERE e.item_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_items i WHERE i.item_id = e.item_id)
UNION ALL SELECT 'orphan_user', count(*) FROM shop_events e
    WHERE e.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.user_id = e.user_id)
UNION ALL SELECT 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_events)) FROM shop_events
