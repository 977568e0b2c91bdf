-- The final feed page, possibly partly filled.
WITH p AS (SELECT DISTINCT * FROM posts),
v AS (SELECT * FROM p WHERE status = 'published' AND author_id IN (SELECT id FROM users) AND category_id IN (SELECT id FROM categories)),
r AS (SELECT id, row_number() OVER (ORDER BY published_at DESC NULLS LAST, created_at DESC NULLS LAST, id DESC) AS rank FROM v),
n AS (SELECT count(*) AS n, greatest(1, CAST(ceil(count(*) / 6.0) AS INTEGER)) AS pages FROM v)
SELECT CAST(pages AS INTEGER) AS page, CAST(rank - 6 * (pages - 1) AS INTEGER) AS slot, id
FROM r, n WHERE rank > 6 * (pages - 1)
