-- Active comments per published post.
WITH pub AS (SELECT DISTINCT id FROM posts WHERE status = 'published'),
n AS (SELECT post_id, count(*) AS k FROM comments WHERE active GROUP BY post_id)
SELECT pub.id, coalesce(n.k, 0) AS active_comments FROM pub LEFT JOIN n ON n.post_id = pub.id
