-- Filter counts on 2024-12-31 with published posts and active comments selected.
WITH dated AS (
  SELECT 'posts' AS table_name, 'created_at' AS facet, created_at AS moment FROM (SELECT DISTINCT id, status, created_at FROM posts) WHERE status = 'published'
  UNION ALL SELECT 'posts', 'published_at', published_at FROM (SELECT DISTINCT id, status, published_at FROM posts) WHERE status = 'published'
  UNION ALL SELECT 'comments', 'created_at', created_at FROM comments WHERE active
  UNION ALL SELECT 'categories', 'created_at', created_at FROM categories),
facets AS (SELECT * FROM (VALUES ('posts', 'created_at'), ('posts', 'published_at'), ('comments', 'created_at'), ('categories', 'created_at')) AS t(table_name, facet)),
ranges AS (SELECT * FROM (VALUES
  ('today', TIMESTAMP '2024-12-31', TIMESTAMP '2025-01-01'), ('past 7 days', TIMESTAMP '2024-12-24', TIMESTAMP '2025-01-01'),
  ('this month', TIMESTAMP '2024-12-01', TIMESTAMP '2025-01-01'), ('this year', TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-01')) AS t(choice, lo, hi))
SELECT f.table_name, f.facet, r.choice, count(d.moment) AS rows
FROM facets f CROSS JOIN ranges r LEFT JOIN dated d
  ON d.table_name = f.table_name AND d.facet = f.facet AND d.moment AT TIME ZONE 'UTC' >= r.lo AND d.moment AT TIME ZONE 'UTC' < r.hi
GROUP BY ALL
UNION ALL SELECT f.table_name, f.facet, 'any', count(d.table_name) FROM facets f LEFT JOIN dated d USING (table_name, facet) GROUP BY ALL
UNION ALL SELECT 'posts', 'published_at', 'no date', count(*) FROM dated WHERE facet = 'published_at' AND moment IS NULL
UNION ALL SELECT 'posts', 'published_at', 'has date', count(*) FROM dated WHERE facet = 'published_at' AND moment IS NOT NULL
UNION ALL SELECT 'comments', 'active', 'true', count(*) FROM comments WHERE active
UNION ALL SELECT 'comments', 'active', 'false', count(*) FROM comments WHERE NOT active
