-- Each requested slug resolved to one published post, or missing or ambiguous.
WITH p AS (SELECT DISTINCT id, slug, status FROM posts),
o AS (SELECT slug, count(*) AS n, min(id) AS id FROM p WHERE status = 'published' GROUP BY slug),
r AS (SELECT slug, count(DISTINCT event_id) AS events FROM view_events GROUP BY slug)
SELECT r.slug, CASE WHEN o.n = 1 THEN 'found' WHEN o.n >= 2 THEN 'ambiguous' ELSE 'missing' END AS status,
  CASE WHEN o.n = 1 THEN o.id END AS post_id, r.events
FROM r LEFT JOIN o ON o.slug = r.slug
