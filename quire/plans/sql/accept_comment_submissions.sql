-- Each comment form post judged: stripped fields, sorted errors, matched post.
WITH pub AS (SELECT slug, min(id) AS post_id FROM (SELECT DISTINCT id, slug, status FROM posts) WHERE status = 'published' GROUP BY slug),
s AS (SELECT seq, ts, slug, regexp_replace(coalesce(name, ''), '\A[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g') AS name, regexp_replace(coalesce(email, ''), '\A[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g') AS email,
             regexp_replace(coalesce(content, ''), '\A[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g') AS content FROM comment_submissions),
j AS (SELECT s.*, pub.post_id FROM s LEFT JOIN pub ON pub.slug = s.slug),
e AS (SELECT *, list_sort(list_filter([
    CASE WHEN name = '' THEN 'name:required' END,
    CASE WHEN name <> '' AND strpos(name, chr(0)) > 0 THEN 'name:null_char' END,
    CASE WHEN name <> '' AND length(name) > 100 THEN 'name:max_length' END,
    CASE WHEN email = '' THEN 'email:required' END,
    CASE WHEN email <> '' AND strpos(email, chr(0)) > 0 THEN 'email:null_char' END,
    CASE WHEN email <> '' AND length(email) > 254 THEN 'email:max_length' END,
    CASE WHEN email <> '' AND NOT regexp_matches(email, '\A[A-Za-z0-9!#$%&''*+/=?^_`{|}~-]+(\.[A-Za-z0-9!#$%&''*+/=?^_`{|}~-]+)*@([A-Za-z0-9]([A-Za-z0-9-]*[A-Za-z0-9])?\.)+[A-Za-z]{2,}\z') THEN 'email:invalid' END,
    CASE WHEN content = '' THEN 'content:required' END,
    CASE WHEN content <> '' AND strpos(content, chr(0)) > 0 THEN 'content:null_char' END,
    CASE WHEN post_id IS NULL THEN 'post:not_found' END], lambda x: x IS NOT NULL)) AS errors FROM j)
SELECT seq, len(errors) = 0 AS accepted, post_id, name, email, content, errors FROM e
