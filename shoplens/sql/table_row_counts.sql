-- Row counts of the raw tables.
SELECT 'shop_users' AS table_name, count(*) AS row_count FROM shop_users
UNION ALL SELECT 'shop_items', count(*) FROM shop_items
UNION ALL SELECT 'shop_events', count(*) FROM shop_events
UNION ALL SELECT 'shop_events_late', count(*) FROM shop_events_late
