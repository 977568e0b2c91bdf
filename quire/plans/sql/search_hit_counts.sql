-- The search page's figure for q = 'the' on page 2, next to the true total.
WITH p AS (SELECT DISTINCT * FROM posts),
v AS (SELECT * FROM p WHERE status = 'published' AND author_id IN (SELECT id FROM users) AND category_id IN (SELECT id FROM categories)),
t AS (SELECT count(*) AS total_hits FROM v WHERE contains(translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'the') OR contains(translate(content, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'the'))
SELECT 'the' AS q, 2 AS page, least(6, greatest(0, total_hits - 6)) AS page_hits, total_hits FROM t
