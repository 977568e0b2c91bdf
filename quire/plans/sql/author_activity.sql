-- Per author: display name, posts, published posts, their views and active comments.
WITH p AS (SELECT DISTINCT id, author_id, category_id, status, views FROM posts),
a AS (SELECT post_id, count(*) AS k FROM comments WHERE active GROUP BY post_id),
r AS (SELECT p.*, coalesce(a.k, 0) AS k FROM p LEFT JOIN a ON a.post_id = p.id),
n AS (SELECT id, username, regexp_replace(coalesce(first_name, '') || ' ' || coalesce(last_name, ''), '\A[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g') AS fullname FROM users)
SELECT n.id AS author_id, CASE WHEN n.fullname = '' THEN n.username ELSE n.fullname END AS author_name, count(*) AS posts,
  count(*) FILTER (WHERE r.status = 'published') AS published_posts,
  coalesce(sum(r.views) FILTER (WHERE r.status = 'published'), 0) AS views,
  coalesce(sum(r.k) FILTER (WHERE r.status = 'published'), 0) AS active_comments
FROM n JOIN r ON r.author_id = n.id GROUP BY n.id, n.username, n.fullname
