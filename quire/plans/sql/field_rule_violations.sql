-- Every stored row breaking a field rule of its table.
WITH p AS (SELECT DISTINCT * FROM posts),
r AS (
  SELECT 'categories' AS table_name, id, 'name' AS field, 'required' AS rule FROM categories WHERE name IS NULL OR name = ''
  UNION ALL SELECT 'categories', id, 'slug', 'required' FROM categories WHERE slug IS NULL OR slug = ''
  UNION ALL SELECT 'categories', id, 'name', 'max_length' FROM categories WHERE length(name) > 100
  UNION ALL SELECT 'categories', id, 'slug', 'max_length' FROM categories WHERE length(slug) > 100
  UNION ALL SELECT 'categories', id, 'slug', 'slug_form' FROM categories WHERE slug <> '' AND NOT regexp_full_match(slug, '[A-Za-z0-9_-]+')
  UNION ALL SELECT 'posts', id, 'title', 'required' FROM p WHERE title IS NULL OR title = ''
  UNION ALL SELECT 'posts', id, 'slug', 'required' FROM p WHERE slug IS NULL OR slug = ''
  UNION ALL SELECT 'posts', id, 'content', 'required' FROM p WHERE content IS NULL OR content = ''
  UNION ALL SELECT 'posts', id, 'status', 'required' FROM p WHERE status IS NULL OR status = ''
  UNION ALL SELECT 'posts', id, 'title', 'max_length' FROM p WHERE length(title) > 200
  UNION ALL SELECT 'posts', id, 'slug', 'max_length' FROM p WHERE length(slug) > 200
  UNION ALL SELECT 'posts', id, 'excerpt', 'max_length' FROM p WHERE length(excerpt) > 300
  UNION ALL SELECT 'posts', id, 'slug', 'slug_form' FROM p WHERE slug <> '' AND NOT regexp_full_match(slug, '[A-Za-z0-9_-]+')
  UNION ALL SELECT 'posts', id, 'status', 'choice' FROM p WHERE status IS NOT NULL AND status NOT IN ('draft', 'published')
  UNION ALL SELECT 'posts', id, 'views', 'negative' FROM p WHERE views < 0
  UNION ALL SELECT 'comments', id, 'name', 'required' FROM comments WHERE name IS NULL OR name = ''
  UNION ALL SELECT 'comments', id, 'email', 'required' FROM comments WHERE email IS NULL OR email = ''
  UNION ALL SELECT 'comments', id, 'content', 'required' FROM comments WHERE content IS NULL OR content = ''
  UNION ALL SELECT 'comments', id, 'name', 'max_length' FROM comments WHERE length(name) > 100
  UNION ALL SELECT 'comments', id, 'email', 'max_length' FROM comments WHERE length(email) > 254
  UNION ALL SELECT 'comments', id, 'email', 'email_form' FROM comments WHERE email <> '' AND NOT regexp_matches(email, '\A[A-Za-z0-9!#$%&''*+/=?^_`{|}~-]+(\.[A-Za-z0-9!#$%&''*+/=?^_`{|}~-]+)*@([A-Za-z0-9]([A-Za-z0-9-]*[A-Za-z0-9])?\.)+[A-Za-z]{2,}\z')
  UNION ALL SELECT 'profiles', id, 'bio', 'max_length' FROM profiles WHERE length(bio) > 500
  UNION ALL SELECT 'profiles', id, 'twitter', 'max_length' FROM profiles WHERE length(twitter) > 50
  UNION ALL SELECT 'profiles', id, 'github', 'max_length' FROM profiles WHERE length(github) > 50
  UNION ALL SELECT 'profiles', id, 'linkedin', 'max_length' FROM profiles WHERE length(linkedin) > 50
  UNION ALL SELECT 'profiles', id, 'website', 'max_length' FROM profiles WHERE length(website) > 200
  UNION ALL SELECT 'profiles', id, 'website', 'url_form' FROM profiles WHERE website <> '' AND NOT regexp_matches(website, '\Ahttps?://[^\s/?#]+'))
SELECT DISTINCT table_name, id, field, rule FROM r
