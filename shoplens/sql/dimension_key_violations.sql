-- Dimension ids held by more than one row.
SELECT 'shop_items' AS table_name, item_id AS id, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_items j WHERE j.item_id = i.item_id)) AS versions
FROM shop_items i WHERE item_id IS NOT NULL GROUP BY item_id HAVING count(*) > 1
UNION ALL
SELECT 'shop_users', user_id, count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_users v WHERE v.user_id = u.user_id))
FROM shop_users u WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
