-- Filter sidebar counts with status = 'published' selected.
WITH p AS (SELECT DISTINCT id, status, featured, category_id FROM posts),
choices AS (SELECT * FROM (VALUES ('status', 'draft'), ('status', 'published'), ('featured', 'true'), ('featured', 'false')) AS t(facet, choice)
            UNION SELECT 'category_id', CAST(id AS VARCHAR) FROM categories),
counts AS (
  SELECT 'status' AS facet, status AS choice, count(*) AS rows FROM p GROUP BY status
  UNION ALL SELECT 'featured', CAST(featured AS VARCHAR), count(*) FROM p WHERE status = 'published' GROUP BY featured
  UNION ALL SELECT 'category_id', CAST(category_id AS VARCHAR), count(*) FROM p WHERE status = 'published' GROUP BY category_id)
SELECT c.facet, c.choice, coalesce(k.rows, 0) AS rows FROM choices c LEFT JOIN counts k ON k.facet = c.facet AND k.choice = c.choice
