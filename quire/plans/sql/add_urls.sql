-- Page links of posts and categories, and percent-encoded media links of post images.
WITH p AS (SELECT DISTINCT id, slug, featured_image FROM posts)
SELECT 'post' AS kind, id,
  CASE WHEN regexp_full_match(slug, '[A-Za-z0-9_-]+') THEN '/post/' || slug || '/' END AS url,
  CASE WHEN featured_image IS NULL OR featured_image = '' THEN NULL ELSE '/media/' || array_to_string(list_transform(
    string_split(featured_image, ''),
    lambda ch: CASE WHEN regexp_full_match(ch, '[A-Za-z0-9_.~/!*()''-]') THEN ch
                    ELSE regexp_replace(hex(encode(ch)), '(..)', '%\1', 'g') END), '') END AS image_url
FROM p
UNION ALL
SELECT 'category', id, CASE WHEN regexp_full_match(slug, '[A-Za-z0-9_-]+') THEN '/category/' || slug || '/' END, CAST(NULL AS VARCHAR)
FROM categories
