-- Visible posts by how often 'the' occurs in title and content, splitting the text at each occurrence.
WITH v AS (SELECT DISTINCT * FROM posts WHERE status = 'published' AND author_id IN (SELECT id FROM users) AND category_id IN (SELECT id FROM categories)),
h AS (SELECT id, title, published_at, created_at,
             CAST(len(string_split(translate(coalesce(title, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'the')) - 1 AS BIGINT)
             + CAST(len(string_split(translate(coalesce(content, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'the')) - 1 AS BIGINT) AS occurrences FROM v),
f AS (SELECT *, row_number() OVER (ORDER BY published_at DESC NULLS LAST, created_at DESC NULLS LAST, id DESC) AS feed_rank FROM h WHERE occurrences > 0)
SELECT id, title, occurrences, row_number() OVER (ORDER BY occurrences DESC, feed_rank) AS relevance_rank, feed_rank FROM f
