-- Visible post pages and non-empty category pages with last modification.
WITH p AS (SELECT DISTINCT * FROM posts),
v AS (SELECT * FROM p WHERE status = 'published' AND author_id IN (SELECT id FROM users) AND category_id IN (SELECT id FROM categories))
SELECT '/post/' || slug || '/' AS loc, 'post' AS kind, updated_at AT TIME ZONE 'UTC' AS lastmod FROM v
UNION ALL
SELECT '/category/' || c.slug || '/', 'category', max(v.updated_at) AT TIME ZONE 'UTC'
FROM categories c JOIN v ON v.category_id = c.id GROUP BY c.id, c.slug
