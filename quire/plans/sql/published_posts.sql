-- Every post whose status is exactly 'published'.
SELECT DISTINCT id, slug, title, published_at AT TIME ZONE 'UTC' AS published_at FROM posts WHERE status = 'published'
