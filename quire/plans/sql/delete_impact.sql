-- Rows per table the cascading delete would remove.
WITH gu AS (SELECT id FROM users WHERE id IN (1)),
gc AS (SELECT id FROM categories WHERE id IN (2)),
gp AS (SELECT DISTINCT id FROM posts WHERE author_id IN (SELECT id FROM gu) OR category_id IN (SELECT id FROM gc)),
gpr AS (SELECT DISTINCT id FROM profiles WHERE user_id IN (SELECT id FROM gu)),
gcm AS (SELECT DISTINCT id FROM comments WHERE post_id IN (SELECT id FROM gp)),
removed AS (
  SELECT 'users' AS table_name, id FROM gu UNION ALL SELECT 'categories', id FROM gc
  UNION ALL SELECT 'posts', id FROM gp UNION ALL SELECT 'profiles', id FROM gpr UNION ALL SELECT 'comments', id FROM gcm),
t AS (SELECT * FROM (VALUES ('users'), ('categories'), ('posts'), ('profiles'), ('comments')) AS t(table_name))
SELECT t.table_name, count(removed.id) AS rows FROM t LEFT JOIN removed USING (table_name) GROUP BY t.table_name
