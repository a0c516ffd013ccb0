-- Funnel counts by 5% bands of shown price over list price, in whole cents.
WITH joined AS (
    SELECT e.event_id, e.event_type,
           (CAST(e.price * 100 AS BIGINT) * 20) // CAST(i.base_price * 100 AS BIGINT) AS band
    FROM shop_events e JOIN shop_items i ON e.item_id = i.item_id
    WHERE e.price IS NOT NULL AND i.base_price > 0
),
counts AS (
    SELECT band,
           count(CASE WHEN event_type = 'impression' THEN event_id END) AS impression,
           count(CASE WHEN event_type = 'click' THEN event_id END) AS click,
           count(CASE WHEN event_type = 'add_cart' THEN event_id END) AS add_cart,
           count(CASE WHEN event_type = 'purchase' THEN event_id END) AS purchase
    FROM joined GROUP BY band
)
SELECT CAST(CAST(band AS DECIMAL(10,0)) * 0.05 AS DECIMAL(6,2)) AS band_start,
       impression, click, add_cart, purchase,
       CAST(CAST(coalesce((CAST(click AS HUGEINT) * 20000 + impression) // nullif(2 * impression, 0), 0) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) AS ctr,
       CAST(CAST(coalesce((CAST(purchase AS HUGEINT) * 20000 + click) // nullif(2 * click, 0), 0) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) AS cvr
FROM counts
