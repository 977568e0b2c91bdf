-- Back-office post order: drafts first, newest created first, pages of 100.
WITH p AS (SELECT DISTINCT id, status, created_at FROM posts),
r AS (SELECT *, row_number() OVER (ORDER BY status ASC NULLS LAST, created_at DESC NULLS LAST, id DESC) AS position FROM p)
SELECT position, CAST((position - 1) // 100 + 1 AS INTEGER) AS page, id, status, created_at AT TIME ZONE 'UTC' AS created_at FROM r
