-- Weighted hits per published post folded into its stored views.
WITH p AS (SELECT DISTINCT * FROM posts),
pub AS (SELECT id, slug, views FROM p WHERE status = 'published'),
e AS (SELECT DISTINCT ON (event_id) event_id, ts, slug, kind FROM view_events ORDER BY event_id, received_at, ts, slug, kind),
w AS (SELECT slug, ts, CASE kind WHEN 'comment_ok' THEN 2 WHEN 'get' THEN 1 WHEN 'comment_bad' THEN 1 ELSE 0 END AS w FROM e),
h AS (SELECT slug, sum(w) AS hits FROM w GROUP BY slug)
SELECT id, pub.slug, views AS views_before, coalesce(h.hits, 0) AS hits, views + coalesce(h.hits, 0) AS views_after
FROM pub LEFT JOIN h ON h.slug = pub.slug
