-- Rows whose mandatory parent is missing.
WITH p AS (SELECT DISTINCT id, author_id, category_id FROM posts)
SELECT 'posts' AS table_name, id, 'author_id' AS parent_column, author_id AS parent_id FROM p
  WHERE author_id IS NULL OR author_id NOT IN (SELECT id FROM users)
UNION ALL SELECT 'posts', id, 'category_id', category_id FROM p
  WHERE category_id IS NULL OR category_id NOT IN (SELECT id FROM categories)
UNION ALL SELECT 'comments', id, 'post_id', post_id FROM comments
  WHERE post_id IS NULL OR post_id NOT IN (SELECT id FROM posts)
UNION ALL SELECT 'profiles', id, 'user_id', user_id FROM profiles
  WHERE user_id IS NULL OR user_id NOT IN (SELECT id FROM users)
