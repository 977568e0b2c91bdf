-- Rows read, distinct, quarantined and written per content table by the load gate.
WITH dc AS (SELECT DISTINCT * FROM categories), du AS (SELECT DISTINCT * FROM users), dp AS (SELECT DISTINCT * FROM posts),
df AS (SELECT DISTINCT * FROM profiles), dm AS (SELECT DISTINCT * FROM comments),
r AS (
  SELECT 'categories' AS table_name, id, 'name' AS field, 'required' AS rule FROM dc WHERE name IS NULL OR name = ''
  UNION ALL SELECT 'categories', id, 'slug', 'required' FROM dc WHERE slug IS NULL OR slug = ''
  UNION ALL SELECT 'categories', id, 'name', 'max_length' FROM dc WHERE length(name) > 100
  UNION ALL SELECT 'categories', id, 'slug', 'max_length' FROM dc WHERE length(slug) > 100
  UNION ALL SELECT 'categories', id, 'slug', 'slug_form' FROM dc WHERE slug <> '' AND NOT regexp_full_match(slug, '[A-Za-z0-9_-]+')
  UNION ALL SELECT 'posts', id, 'title', 'required' FROM dp WHERE title IS NULL OR title = ''
  UNION ALL SELECT 'posts', id, 'slug', 'required' FROM dp WHERE slug IS NULL OR slug = ''
  UNION ALL SELECT 'posts', id, 'content', 'required' FROM dp WHERE content IS NULL OR content = ''
  UNION ALL SELECT 'posts', id, 'status', 'required' FROM dp WHERE status IS NULL OR status = ''
  UNION ALL SELECT 'posts', id, 'title', 'max_length' FROM dp WHERE length(title) > 200
  UNION ALL SELECT 'posts', id, 'slug', 'max_length' FROM dp WHERE length(slug) > 200
  UNION ALL SELECT 'posts', id, 'excerpt', 'max_length' FROM dp WHERE length(excerpt) > 300
  UNION ALL SELECT 'posts', id, 'slug', 'slug_form' FROM dp WHERE slug <> '' AND NOT regexp_full_match(slug, '[A-Za-z0-9_-]+')
  UNION ALL SELECT 'posts', id, 'status', 'choice' FROM dp WHERE status IS NOT NULL AND status NOT IN ('draft', 'published')
  UNION ALL SELECT 'posts', id, 'views', 'negative' FROM dp WHERE views < 0
  UNION ALL SELECT 'comments', id, 'name', 'required' FROM dm WHERE name IS NULL OR name = ''
  UNION ALL SELECT 'comments', id, 'email', 'required' FROM dm WHERE email IS NULL OR email = ''
  UNION ALL SELECT 'comments', id, 'content', 'required' FROM dm WHERE content IS NULL OR content = ''
  UNION ALL SELECT 'comments', id, 'name', 'max_length' FROM dm WHERE length(name) > 100
  UNION ALL SELECT 'comments', id, 'email', 'max_length' FROM dm WHERE length(email) > 254
  UNION ALL SELECT 'comments', id, 'email', 'email_form' FROM dm WHERE email <> '' AND NOT regexp_matches(email, '\A[A-Za-z0-9!#$%&''*+/=?^_`{|}~-]+(\.[A-Za-z0-9!#$%&''*+/=?^_`{|}~-]+)*@([A-Za-z0-9]([A-Za-z0-9-]*[A-Za-z0-9])?\.)+[A-Za-z]{2,}\z')
  UNION ALL SELECT 'profiles', id, 'bio', 'max_length' FROM df WHERE length(bio) > 500
  UNION ALL SELECT 'profiles', id, 'twitter', 'max_length' FROM df WHERE length(twitter) > 50
  UNION ALL SELECT 'profiles', id, 'github', 'max_length' FROM df WHERE length(github) > 50
  UNION ALL SELECT 'profiles', id, 'linkedin', 'max_length' FROM df WHERE length(linkedin) > 50
  UNION ALL SELECT 'profiles', id, 'website', 'max_length' FROM df WHERE length(website) > 200
  UNION ALL SELECT 'profiles', id, 'website', 'url_form' FROM df WHERE website <> '' AND NOT regexp_matches(website, '\Ahttps?://[^\s/?#]+')),
o AS (
  SELECT 'posts' AS table_name, id FROM dp WHERE author_id IS NULL OR author_id NOT IN (SELECT id FROM du)
  UNION ALL SELECT 'posts', id FROM dp WHERE category_id IS NULL OR category_id NOT IN (SELECT id FROM dc)
  UNION ALL SELECT 'comments', id FROM dm WHERE post_id IS NULL OR post_id NOT IN (SELECT id FROM dp)
  UNION ALL SELECT 'profiles', id FROM df WHERE user_id IS NULL OR user_id NOT IN (SELECT id FROM du)),
bad AS (SELECT table_name, id FROM r UNION SELECT table_name, id FROM o),
q AS (
  SELECT 'categories' AS table_name, count(*) AS n FROM dc WHERE id IN (SELECT id FROM bad WHERE table_name = 'categories')
    OR id IN (SELECT id FROM dc GROUP BY id HAVING count(*) > 1) OR name IN (SELECT name FROM dc GROUP BY name HAVING count(*) > 1)
    OR slug IN (SELECT slug FROM dc GROUP BY slug HAVING count(*) > 1)
  UNION ALL SELECT 'users', count(*) FROM du WHERE id IN (SELECT id FROM du GROUP BY id HAVING count(*) > 1)
    OR username IN (SELECT username FROM du GROUP BY username HAVING count(*) > 1)
  UNION ALL SELECT 'posts', count(*) FROM dp WHERE id IN (SELECT id FROM bad WHERE table_name = 'posts')
    OR id IN (SELECT id FROM dp GROUP BY id HAVING count(*) > 1) OR slug IN (SELECT slug FROM dp GROUP BY slug HAVING count(*) > 1)
  UNION ALL SELECT 'profiles', count(*) FROM df WHERE id IN (SELECT id FROM bad WHERE table_name = 'profiles')
    OR id IN (SELECT id FROM df GROUP BY id HAVING count(*) > 1) OR user_id IN (SELECT user_id FROM df GROUP BY user_id HAVING count(*) > 1)
  UNION ALL SELECT 'comments', count(*) FROM dm WHERE id IN (SELECT id FROM bad WHERE table_name = 'comments')
    OR id IN (SELECT id FROM dm GROUP BY id HAVING count(*) > 1)),
n AS (
  SELECT 'categories' AS table_name, (SELECT count(*) FROM categories) AS rows_read, (SELECT count(*) FROM dc) AS rows_distinct
  UNION ALL SELECT 'users', (SELECT count(*) FROM users), (SELECT count(*) FROM du)
  UNION ALL SELECT 'posts', (SELECT count(*) FROM posts), (SELECT count(*) FROM dp)
  UNION ALL SELECT 'profiles', (SELECT count(*) FROM profiles), (SELECT count(*) FROM df)
  UNION ALL SELECT 'comments', (SELECT count(*) FROM comments), (SELECT count(*) FROM dm))
SELECT n.table_name, rows_read, rows_distinct, q.n AS rows_quarantined, rows_distinct - q.n AS rows_written
FROM n JOIN q ON q.table_name = n.table_name
