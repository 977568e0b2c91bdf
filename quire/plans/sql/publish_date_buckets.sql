-- Posts per day, month or year bucket of the publication time.
WITH p AS (SELECT DISTINCT id, published_at AT TIME ZONE 'UTC' AS t FROM posts WHERE published_at IS NOT NULL),
l AS (SELECT CASE WHEN date_trunc('month', min(t)) = date_trunc('month', max(t)) THEN 'day'
                  WHEN year(min(t)) = year(max(t)) THEN 'month' ELSE 'year' END AS level FROM p)
SELECT level, date_trunc(level, t) AS bucket_start, count(*) AS posts FROM p, l GROUP BY level, date_trunc(level, t)
