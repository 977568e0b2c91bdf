-- Distinct events and weighted hits per published post and UTC day.
WITH p AS (SELECT DISTINCT * FROM posts),
pub AS (SELECT id, slug, views FROM p WHERE status = 'published'),
e AS (SELECT DISTINCT ON (event_id) event_id, ts, slug, kind FROM view_events ORDER BY event_id, received_at, ts, slug, kind),
w AS (SELECT slug, ts, CASE kind WHEN 'comment_ok' THEN 2 WHEN 'get' THEN 1 WHEN 'comment_bad' THEN 1 ELSE 0 END AS w FROM e)
SELECT pub.id, CAST(w.ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS events, sum(w.w) AS hits
FROM pub JOIN w ON w.slug = pub.slug GROUP BY pub.id, CAST(w.ts AT TIME ZONE 'UTC' AS DATE)
