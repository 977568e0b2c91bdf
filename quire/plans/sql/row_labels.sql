-- The display label of every record of the five tables, tagged with its table.
WITH p AS (SELECT DISTINCT id, title, status FROM posts)
SELECT 'category' AS table_name, id, name AS label, NULL::VARCHAR AS status_label FROM categories
UNION ALL
SELECT 'post', id, title, CASE WHEN status = 'draft' THEN 'Draft' WHEN status = 'published' THEN 'Published' ELSE status END FROM p
UNION ALL
SELECT 'comment', c.id, 'Comment by ' || coalesce(c.name, '') || ' on ' || p.title, NULL FROM comments c LEFT JOIN (SELECT DISTINCT id, title FROM posts) p ON p.id = c.post_id
UNION ALL
SELECT 'profile', f.id, u.username || '''s Profile', NULL FROM profiles f LEFT JOIN users u ON u.id = f.user_id
UNION ALL
SELECT 'user', id, username, NULL FROM users
