-- Published posts, categories and total views of published posts.
WITH pub AS (SELECT DISTINCT id, views FROM posts WHERE status = 'published')
SELECT (SELECT count(*) FROM pub) AS published_posts, (SELECT count(*) FROM categories) AS categories,
  (SELECT coalesce(sum(views), 0) FROM pub) AS total_views
