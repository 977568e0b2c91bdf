-- Comments whose post exists, with the post title.
WITH p AS (SELECT DISTINCT id, title FROM posts)
SELECT c.id, c.name, p.title AS post_title, c.email, c.created_at AT TIME ZONE 'UTC' AS created_at, c.active
FROM comments c JOIN p ON p.id = c.post_id
