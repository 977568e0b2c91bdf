-- Posts published in the seven days before 2024-12-31 (half-open, UTC).
SELECT DISTINCT id, published_at AT TIME ZONE 'UTC' AS published_at FROM posts
WHERE published_at AT TIME ZONE 'UTC' >= TIMESTAMP '2024-12-24 00:00:00' AND published_at AT TIME ZONE 'UTC' < TIMESTAMP '2025-01-01 00:00:00'
