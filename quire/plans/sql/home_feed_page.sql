-- Page 3 of the home feed at six posts a page.
WITH p AS (SELECT DISTINCT * FROM posts),
v AS (SELECT * FROM p WHERE status = 'published' AND author_id IN (SELECT id FROM users) AND category_id IN (SELECT id FROM categories)),
r AS (SELECT *, row_number() OVER (ORDER BY published_at DESC NULLS LAST, created_at DESC NULLS LAST, id DESC) AS rank FROM v)
SELECT CAST(rank - 12 AS INTEGER) AS slot, r.id, r.title, u.username, c.name AS category_name,
       r.published_at AT TIME ZONE 'UTC' AS published_at
FROM r JOIN users u ON u.id = r.author_id JOIN categories c ON c.id = r.category_id
WHERE rank BETWEEN 13 AND 18
