-- The published post with slug 'welcome-to-the-reading-room'.
SELECT DISTINCT id, slug, title, author_id, category_id, published_at AT TIME ZONE 'UTC' AS published_at, views
FROM posts WHERE status = 'published' AND slug = 'welcome-to-the-reading-room'
