-- Funnel counts and rates per catalogue category over the whole log.
WITH joined AS (
    SELECT e.event_id, e.event_type, i.category
    FROM shop_events e LEFT JOIN shop_items i ON e.item_id = i.item_id
),
counts AS (
    SELECT category,
           count(CASE WHEN event_type = 'impression' THEN event_id END) AS impression,
           count(CASE WHEN event_type = 'click' THEN event_id END) AS click,
           count(CASE WHEN event_type = 'add_cart' THEN event_id END) AS add_cart,
           count(CASE WHEN event_type = 'purchase' THEN event_id END) AS purchase
    FROM joined GROUP BY category
)
SELECT category, impression, click, add_cart, purchase,
       CAST(CAST(coalesce((CAST(click AS HUGEINT) * 20000 + impression) // nullif(2 * impression, 0), 0) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) AS ctr,
       CAST(CAST(coalesce((CAST(add_cart AS HUGEINT) * 20000 + click) // nullif(2 * click, 0), 0) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) AS cart_rate,
       CAST(CAST(coalesce((CAST(purchase AS HUGEINT) * 20000 + click) // nullif(2 * click, 0), 0) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) AS cvr
FROM counts
