-- Headings of each result page of six posts, for every category name and the empty string.
WITH q AS (SELECT DISTINCT name AS q FROM categories WHERE name IS NOT NULL UNION SELECT ''),
p AS (SELECT DISTINCT p.id, title, content FROM posts p JOIN users u ON u.id = author_id JOIN categories c ON c.id = category_id WHERE status = 'published'),
hits AS (SELECT q.q, count(p.id) AS n FROM q LEFT JOIN p ON q.q <> '' AND (
  contains(translate(coalesce(title, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), translate(q.q, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
  OR contains(translate(coalesce(content, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), translate(q.q, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))) GROUP BY q.q),
pages AS (SELECT q, unnest(range(greatest(1, (n + 5) // 6))) + 1 AS page, n FROM hits),
shown AS (SELECT q, page, least(6, n - 6 * (page - 1)) AS n,
  '"' || replace(replace(replace(replace(replace(q, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') || '"' AS quoted FROM pages)
SELECT q, CAST(page AS INT) AS page, CASE WHEN q = '' THEN 'Enter a search term' ELSE 'Results for ' || quoted END AS subheading,
  CASE WHEN q = '' THEN '' ELSE 'Found ' || n || CASE WHEN n = 1 THEN ' result for ' ELSE ' results for ' END || quoted END AS label FROM shown
