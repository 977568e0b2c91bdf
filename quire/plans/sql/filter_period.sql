-- Posts published in March 2024 (UTC).
SELECT DISTINCT id, published_at AT TIME ZONE 'UTC' AS published_at FROM posts
WHERE published_at AT TIME ZONE 'UTC' >= TIMESTAMP '2024-03-01 00:00:00' AND published_at AT TIME ZONE 'UTC' < TIMESTAMP '2024-04-01 00:00:00'
