-- Public search for every distinct category name, hits ranked in feed order.
WITH p AS (SELECT DISTINCT * FROM posts),
v AS (SELECT * FROM p WHERE status = 'published' AND author_id IN (SELECT id FROM users) AND category_id IN (SELECT id FROM categories)),
q AS (SELECT DISTINCT name AS q FROM categories WHERE name IS NOT NULL AND name <> ''),
h AS (SELECT q.q, v.* FROM q JOIN v ON
      contains(translate(v.title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), translate(q.q, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
   OR contains(translate(v.content, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), translate(q.q, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')))
SELECT q, id AS post_id, CAST(row_number() OVER (PARTITION BY q ORDER BY published_at DESC NULLS LAST, created_at DESC NULLS LAST, id DESC) AS INTEGER) AS rank FROM h
