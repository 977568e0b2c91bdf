-- Publication time stamped on published posts lacking one.
WITH p AS (SELECT DISTINCT id, status, published_at FROM posts)
SELECT id, status,
  CASE WHEN status = 'published' AND published_at IS NULL THEN TIMESTAMP '2024-12-31 12:00:00'
       ELSE published_at AT TIME ZONE 'UTC' END AS published_at,
  coalesce(status = 'published' AND published_at IS NULL, false) AS stamped
FROM p
