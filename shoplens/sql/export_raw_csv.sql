-- Rows written per raw table.
SELECT 'users' AS table_name, count(*) AS row_count FROM shop_users
UNION ALL SELECT 'items', count(*) FROM shop_items
UNION ALL SELECT 'events', count(*) FROM shop_events
