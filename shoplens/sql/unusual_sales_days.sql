WITH log AS (
  SELECT * FROM shop_events UNION ALL SELECT * FROM shop_events_late
), dates AS (
  SELECT DISTINCT CAST(event_time AS DATE) AS event_date FROM log
), sales AS (
  SELECT trim(category, ' ') AS category, CAST(event_time AS DATE) AS event_date, sum(coalesce(quantity * price, 0)) AS gmv
  FROM log LEFT JOIN shop_items USING (item_id) WHERE event_type = 'purchase' GROUP BY ALL
), asked AS (
  SELECT category, event_date FROM (SELECT DISTINCT category FROM sales), dates
  WHERE event_date >= (SELECT min(event_date) FROM dates) + 56 AND event_date < (SELECT max(event_date) FROM dates)
), earlier AS (
  SELECT a.category, a.event_date, w, coalesce(s.gmv, 0) AS gmv
  FROM (SELECT asked.*, unnest(range(0, 9)) AS w FROM asked) a
  LEFT JOIN sales s ON s.category IS NOT DISTINCT FROM a.category AND s.event_date = a.event_date - CAST(7 * w AS INTEGER)
), usual AS (
  SELECT category, event_date, max(gmv) FILTER (WHERE w = 0) AS gmv, list_sort(list(gmv) FILTER (WHERE w > 0)) AS before FROM earlier GROUP BY ALL
), middle AS (
  SELECT *, CAST((before[4] + before[5]) * 0.5 AS DECIMAL(18, 3)) AS usual FROM usual
), distances AS (
  SELECT *, list_sort(list_transform(before, lambda x: abs(x - usual))) AS off FROM middle
), spreads AS (
  SELECT *, CAST((off[4] + off[5]) * 0.5 AS DECIMAL(18, 4)) AS spread FROM distances
)
SELECT category, event_date, CAST(gmv AS DECIMAL(18, 2)) AS gmv, usual, spread,
  CASE WHEN gmv - usual > 8 * spread THEN 'high' WHEN usual - gmv > 8 * spread THEN 'low' ELSE 'normal' END AS verdict
FROM spreads
