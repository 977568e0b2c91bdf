-- The nearest published post of every requested slug that no post has.
WITH broken AS (SELECT slug, count(DISTINCT event_id) AS events, translate(regexp_replace(slug, '\A[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM view_events WHERE slug NOT IN (SELECT slug FROM posts WHERE slug IS NOT NULL) GROUP BY slug),
pub AS (SELECT DISTINCT id, slug, translate(regexp_replace(slug, '\A[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS target FROM posts WHERE status = 'published'),
near AS (SELECT t.text, min((levenshtein(t.text, pub.target), pub.id, pub.slug)) AS best
  FROM (SELECT DISTINCT text FROM broken) t JOIN pub ON abs(length(t.text) - length(pub.target)) <= 4 AND levenshtein(t.text, pub.target) <= 4
  GROUP BY t.text)
SELECT broken.slug, events, best[2] AS post_id, best[3] AS target_slug, best[1] AS distance FROM broken LEFT JOIN near USING (text)
