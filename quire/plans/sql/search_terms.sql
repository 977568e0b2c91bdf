-- All posts where both terms 'Étude' and 'of the' occur in title or content.
WITH p AS (SELECT DISTINCT id, status, title, content FROM posts)
SELECT id, status FROM p
WHERE (coalesce(contains(translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'Étude'), false) OR coalesce(contains(translate(content, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'Étude'), false))
  AND (coalesce(contains(translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'of the'), false) OR coalesce(contains(translate(content, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'of the'), false))
