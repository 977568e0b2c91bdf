-- Home-page card fields of every visible post.
WITH p AS (SELECT DISTINCT * FROM posts),
v AS (SELECT * FROM p WHERE status = 'published' AND author_id IN (SELECT id FROM users) AND category_id IN (SELECT id FROM categories)),
e AS (SELECT v.*, u.username, u.first_name, u.last_name, c.name AS category_name,
        list_filter(regexp_split_to_array(coalesce(v.excerpt, ''), '[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda x: x <> '') AS w,
        regexp_replace(coalesce(u.first_name, '') || ' ' || coalesce(u.last_name, ''), '\A[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g') AS fullname
      FROM v JOIN users u ON u.id = v.author_id JOIN categories c ON c.id = v.category_id)
SELECT id, title, '/post/' || slug || '/' AS url,
  CASE WHEN featured_image IS NULL OR featured_image = '' THEN NULL ELSE '/media/' || featured_image END AS image_url,
  CASE WHEN len(w) > 20 THEN array_to_string(w[1:20], ' ') || ' …' ELSE array_to_string(w, ' ') END AS teaser, CASE WHEN fullname = '' THEN username ELSE fullname END AS author_name,
  coalesce(strftime(published_at AT TIME ZONE 'UTC', '%b %d, %Y'), '') AS date_label, category_name, views, featured
FROM e
