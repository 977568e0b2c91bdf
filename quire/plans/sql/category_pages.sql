-- Rank, page and slot of every visible post within its category.
WITH p AS (SELECT DISTINCT * FROM posts),
v AS (SELECT * FROM p WHERE status = 'published' AND author_id IN (SELECT id FROM users) AND category_id IN (SELECT id FROM categories)),
r AS (SELECT category_id, id, row_number() OVER (PARTITION BY category_id ORDER BY published_at DESC NULLS LAST, created_at DESC NULLS LAST, id DESC) AS rank FROM v)
SELECT category_id, id, rank, CAST((rank - 1) // 6 + 1 AS INTEGER) AS page, CAST((rank - 1) % 6 + 1 AS INTEGER) AS slot FROM r
