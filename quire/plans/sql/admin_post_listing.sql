-- Every post whose author and category exist, drafts included.
SELECT DISTINCT p.id, p.title, u.username AS author, c.name AS category, p.status, p.featured, p.views,
       p.published_at AT TIME ZONE 'UTC' AS published_at
FROM posts p JOIN users u ON u.id = p.author_id JOIN categories c ON c.id = p.category_id
