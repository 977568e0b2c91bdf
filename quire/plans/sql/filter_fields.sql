-- Published, featured posts of category 1.
SELECT DISTINCT id, title, views FROM posts WHERE status = 'published' AND featured AND category_id = 1
