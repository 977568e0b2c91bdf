-- Per author: dated published posts with an active comment made after
-- publication, and the exact median seconds to the first such comment.
WITH p AS (SELECT DISTINCT id, author_id, published_at, status FROM posts),
pub AS (SELECT id, author_id, published_at FROM p WHERE status = 'published' AND published_at IS NOT NULL),
f AS (SELECT pub.id, pub.author_id, min(c.created_at) AS first_at, min(pub.published_at) AS published_at
      FROM comments c JOIN pub ON pub.id = c.post_id
      WHERE c.active AND c.created_at >= pub.published_at GROUP BY pub.id, pub.author_id)
SELECT author_id, count(*) AS posts,
  quantile_cont((epoch_us(first_at) - epoch_us(published_at)) / 1000000.0, 0.5) AS median_seconds
FROM f GROUP BY author_id
