-- Sidebar categories in name order with post counts, drafts included.
WITH n AS (SELECT category_id, count(DISTINCT id) AS k FROM posts GROUP BY category_id)
SELECT CAST(row_number() OVER (ORDER BY c.name, c.id) AS INTEGER) AS position, c.slug, c.name,
  coalesce(n.k, 0) AS post_count, coalesce(c.slug = 'reading-room', false) AS is_current
FROM categories c LEFT JOIN n ON n.category_id = c.id
