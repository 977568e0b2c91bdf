-- Posts, published posts, their views and active comments per category.
WITH p AS (SELECT DISTINCT id, author_id, category_id, status, views FROM posts),
a AS (SELECT post_id, count(*) AS k FROM comments WHERE active GROUP BY post_id),
r AS (SELECT p.*, coalesce(a.k, 0) AS k FROM p LEFT JOIN a ON a.post_id = p.id)
SELECT c.id, c.name, count(r.id) AS posts, count(r.id) FILTER (WHERE r.status = 'published') AS published_posts,
  coalesce(sum(r.views) FILTER (WHERE r.status = 'published'), 0) AS views,
  coalesce(sum(r.k) FILTER (WHERE r.status = 'published'), 0) AS active_comments
FROM categories c LEFT JOIN r ON r.category_id = c.id GROUP BY c.id, c.name
