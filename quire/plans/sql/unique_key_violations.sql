-- Values held by two or more distinct rows in a unique key.
WITH c AS (SELECT DISTINCT * FROM categories), u AS (SELECT DISTINCT * FROM users), p AS (SELECT DISTINCT * FROM posts),
f AS (SELECT DISTINCT * FROM profiles), m AS (SELECT DISTINCT * FROM comments),
k AS (
  SELECT 'categories' AS table_name, 'id' AS key_column, CAST(id AS VARCHAR) AS value FROM c
  UNION ALL SELECT 'categories', 'name', name FROM c UNION ALL SELECT 'categories', 'slug', slug FROM c
  UNION ALL SELECT 'users', 'id', CAST(id AS VARCHAR) FROM u UNION ALL SELECT 'users', 'username', username FROM u
  UNION ALL SELECT 'posts', 'id', CAST(id AS VARCHAR) FROM p UNION ALL SELECT 'posts', 'slug', slug FROM p
  UNION ALL SELECT 'profiles', 'id', CAST(id AS VARCHAR) FROM f UNION ALL SELECT 'profiles', 'user_id', CAST(user_id AS VARCHAR) FROM f
  UNION ALL SELECT 'comments', 'id', CAST(id AS VARCHAR) FROM m)
SELECT table_name, key_column, value, count(*) AS row_count FROM k WHERE value IS NOT NULL
GROUP BY table_name, key_column, value HAVING count(*) > 1
