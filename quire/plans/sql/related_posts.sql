-- The first three other published posts of the same category, in feed order (full self join).
WITH pub AS (SELECT DISTINCT id, category_id, published_at, created_at FROM posts WHERE status = 'published'),
pairs AS (SELECT a.id AS post_id, b.id AS related_id,
  row_number() OVER (PARTITION BY a.id ORDER BY b.published_at DESC NULLS LAST, b.created_at DESC NULLS LAST, b.id DESC) AS rank
  FROM pub a JOIN pub b ON a.category_id = b.category_id AND a.id <> b.id)
SELECT post_id, related_id, CAST(rank AS INTEGER) AS rank FROM pairs WHERE rank <= 3
