-- Distinct events, weighted hits and posts hit per category and UTC day; an
-- event counts where its slug names exactly one published post.
WITH p AS (SELECT DISTINCT id, slug, category_id, status FROM posts),
one AS (SELECT slug, min(id) AS id FROM p WHERE status = 'published' AND slug IS NOT NULL GROUP BY slug HAVING count(DISTINCT id) = 1),
e AS (SELECT DISTINCT ON (event_id) event_id, ts, slug, kind FROM view_events ORDER BY event_id, received_at, ts, slug, kind),
d AS (SELECT slug, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS events,
        sum(CASE kind WHEN 'comment_ok' THEN 2 WHEN 'get' THEN 1 WHEN 'comment_bad' THEN 1 ELSE 0 END) AS hits
      FROM e GROUP BY 1, 2),
c AS (SELECT id, min(name) AS name FROM categories GROUP BY id)
SELECT p.category_id, c.name AS category_name, d.day, count(*) AS posts, sum(d.events) AS events, sum(d.hits) AS hits
FROM d JOIN one ON one.slug = d.slug JOIN p ON p.id = one.id LEFT JOIN c ON c.id = p.category_id
GROUP BY p.category_id, c.name, d.day
