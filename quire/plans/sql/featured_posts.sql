-- First three featured visible posts in feed order.
WITH p AS (SELECT DISTINCT * FROM posts),
v AS (SELECT * FROM p WHERE status = 'published' AND author_id IN (SELECT id FROM users) AND category_id IN (SELECT id FROM categories)),
r AS (SELECT id, title, row_number() OVER (ORDER BY published_at DESC NULLS LAST, created_at DESC NULLS LAST, id DESC) AS position FROM v WHERE featured)
SELECT CAST(position AS INTEGER) AS position, id, title FROM r WHERE position <= 3
