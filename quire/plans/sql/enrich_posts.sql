-- Visible posts with author and category attached.
WITH p AS (SELECT DISTINCT * FROM posts),
v AS (SELECT * FROM p WHERE status = 'published' AND author_id IN (SELECT id FROM users) AND category_id IN (SELECT id FROM categories))
SELECT v.id, v.title, v.author_id, u.username, v.category_id, c.name AS category_name, c.slug AS category_slug
FROM v JOIN users u ON u.id = v.author_id JOIN categories c ON c.id = v.category_id
