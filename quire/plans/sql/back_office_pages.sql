-- Ids on every page of a hundred rows, for each back-office list by each of its columns in both directions.
WITH p AS (SELECT DISTINCT id, title, author_id, category_id, status, featured, views, published_at FROM posts),
posts_list AS (SELECT p.id, title, u.username AS author, c.name AS category, status, featured, views, published_at
  FROM p JOIN users u ON u.id = author_id JOIN categories c ON c.id = category_id),
comments_list AS (SELECT c.id, c.name, p.title AS post_title, email, created_at, active FROM comments c JOIN p ON p.id = post_id),
categories_list AS (SELECT id, name, slug, created_at, (SELECT count(*) FROM p WHERE category_id = c.id) AS post_count FROM categories c),
profiles_list AS (SELECT p.id, username, website, twitter, github FROM profiles p JOIN users u ON u.id = user_id),
ranked AS (
  SELECT 'posts' AS table_name, id, unnest([
    {'sort_by': 'title', 'k': rank() OVER (ORDER BY title NULLS FIRST)}, {'sort_by': 'author', 'k': rank() OVER (ORDER BY author NULLS FIRST)},
    {'sort_by': 'category', 'k': rank() OVER (ORDER BY category NULLS FIRST)}, {'sort_by': 'status', 'k': rank() OVER (ORDER BY status NULLS FIRST)},
    {'sort_by': 'featured', 'k': rank() OVER (ORDER BY featured NULLS FIRST)}, {'sort_by': 'views', 'k': rank() OVER (ORDER BY views NULLS FIRST)},
    {'sort_by': 'published_at', 'k': rank() OVER (ORDER BY published_at NULLS FIRST)}]) AS o FROM posts_list
  UNION ALL SELECT 'comments', id, unnest([
    {'sort_by': 'name', 'k': rank() OVER (ORDER BY name NULLS FIRST)}, {'sort_by': 'post_title', 'k': rank() OVER (ORDER BY post_title NULLS FIRST)},
    {'sort_by': 'email', 'k': rank() OVER (ORDER BY email NULLS FIRST)}, {'sort_by': 'created_at', 'k': rank() OVER (ORDER BY created_at NULLS FIRST)},
    {'sort_by': 'active', 'k': rank() OVER (ORDER BY active NULLS FIRST)}]) FROM comments_list
  UNION ALL SELECT 'categories', id, unnest([
    {'sort_by': 'name', 'k': rank() OVER (ORDER BY name NULLS FIRST)}, {'sort_by': 'slug', 'k': rank() OVER (ORDER BY slug NULLS FIRST)},
    {'sort_by': 'created_at', 'k': rank() OVER (ORDER BY created_at NULLS FIRST)}, {'sort_by': 'post_count', 'k': rank() OVER (ORDER BY post_count NULLS FIRST)}]) FROM categories_list
  UNION ALL SELECT 'profiles', id, unnest([
    {'sort_by': 'username', 'k': rank() OVER (ORDER BY username NULLS FIRST)}, {'sort_by': 'website', 'k': rank() OVER (ORDER BY website NULLS FIRST)},
    {'sort_by': 'twitter', 'k': rank() OVER (ORDER BY twitter NULLS FIRST)}, {'sort_by': 'github', 'k': rank() OVER (ORDER BY github NULLS FIRST)}]) FROM profiles_list),
placed AS (
  SELECT table_name, o.sort_by, d.direction, id,
    row_number() OVER (PARTITION BY table_name, o.sort_by, d.direction ORDER BY CASE WHEN d.direction = 'asc' THEN o.k ELSE -o.k END, id DESC) AS place
  FROM ranked CROSS JOIN (VALUES ('asc'), ('desc')) AS d(direction))
SELECT table_name, sort_by, direction, CAST((place - 1) // 100 + 1 AS INT) AS page, list(id ORDER BY place) AS ids
FROM placed GROUP BY ALL
