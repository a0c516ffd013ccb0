WITH seen AS (
  SELECT DISTINCT session_id, item_id FROM shop_events
  WHERE event_type IN ('click', 'add_cart', 'purchase') AND session_id IS NOT NULL AND item_id IS NOT NULL
), sizes AS (
  SELECT item_id, count(*) AS n FROM seen GROUP BY item_id
), pairs AS (
  SELECT a.item_id, b.item_id AS related_item_id, count(*) AS together
  FROM seen a JOIN seen b ON a.session_id = b.session_id AND a.item_id <> b.item_id GROUP BY 1, 2
), compared AS (
  SELECT p.*, together / (x.n + y.n - together) AS similarity
  FROM pairs p JOIN sizes x ON x.item_id = p.item_id JOIN sizes y ON y.item_id = p.related_item_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, related_item_id) AS rank FROM compared
)
SELECT item_id, rank, related_item_id, together, similarity FROM ranked WHERE rank <= 10
