-- Media files no post image or avatar refers to.
SELECT path, length, modification_time AT TIME ZONE 'UTC' AS modification_time FROM media_files m
WHERE NOT EXISTS (SELECT 1 FROM posts p WHERE p.featured_image = m.path)
  AND NOT EXISTS (SELECT 1 FROM profiles f WHERE f.avatar = m.path)
