-- Empty excerpts filled from the first 200 characters of the content.
WITH p AS (SELECT DISTINCT id, excerpt, content FROM posts)
SELECT id,
  CASE WHEN (excerpt IS NULL OR excerpt = '') AND content IS NOT NULL
       THEN CASE WHEN length(content) > 200 THEN substr(content, 1, 200) || '...' ELSE content END
       ELSE excerpt END AS excerpt,
  ((excerpt IS NULL OR excerpt = '') AND content IS NOT NULL) AS filled
FROM p
