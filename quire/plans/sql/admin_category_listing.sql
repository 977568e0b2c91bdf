-- Categories with post counts, drafts included.
WITH n AS (SELECT category_id, count(DISTINCT id) AS k FROM posts GROUP BY category_id)
SELECT c.id, c.name, c.slug, c.created_at AT TIME ZONE 'UTC' AS created_at, coalesce(n.k, 0) AS post_count
FROM categories c LEFT JOIN n ON n.category_id = c.id
