-- The ids of everything that belongs to each e-mail address.
WITH stored AS (SELECT 'user' AS kind, id, email FROM users
  UNION ALL SELECT 'comment', id, email FROM comments
  UNION ALL SELECT 'form', seq, email FROM comment_submissions),
held AS (SELECT kind, id, translate(regexp_replace(email, '\A[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email FROM stored),
own AS (SELECT DISTINCT * FROM held WHERE email <> ''),
rows AS (SELECT * FROM own
  UNION SELECT 'profile', p.id, own.email FROM own JOIN profiles p ON own.kind = 'user' AND p.user_id = own.id
  UNION SELECT 'post', p.id, own.email FROM own JOIN posts p ON own.kind = 'user' AND p.author_id = own.id)
SELECT email,
  coalesce(list(id ORDER BY id) FILTER (WHERE kind = 'user'), []) AS user_ids,
  coalesce(list(id ORDER BY id) FILTER (WHERE kind = 'profile'), []) AS profile_ids,
  coalesce(list(id ORDER BY id) FILTER (WHERE kind = 'post'), []) AS post_ids,
  coalesce(list(id ORDER BY id) FILTER (WHERE kind = 'comment'), []) AS comment_ids,
  coalesce(list(id ORDER BY id) FILTER (WHERE kind = 'form'), []) AS submission_seqs
FROM rows GROUP BY email
