-- 'Comment by NAME on TITLE' for every comment.
WITH p AS (SELECT DISTINCT id, title FROM posts)
SELECT c.id, 'Comment by ' || coalesce(c.name, '') || ' on ' || p.title AS label FROM comments c LEFT JOIN p ON p.id = c.post_id
