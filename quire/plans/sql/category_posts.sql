-- The 'reading-room' category page: visible posts in feed order with header fields.
WITH p AS (SELECT DISTINCT * FROM posts),
v AS (SELECT * FROM p WHERE status = 'published' AND author_id IN (SELECT id FROM users) AND category_id IN (SELECT id FROM categories))
SELECT CAST(row_number() OVER (ORDER BY v.published_at DESC NULLS LAST, v.created_at DESC NULLS LAST, v.id DESC) AS INTEGER) AS position,
  v.id, v.title, c.name AS category_name, c.description AS category_description
FROM v JOIN categories c ON c.id = v.category_id WHERE c.slug = 'reading-room'
