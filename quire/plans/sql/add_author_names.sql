-- Display name of every user.
WITH n AS (SELECT id, username, regexp_replace(coalesce(first_name, '') || ' ' || coalesce(last_name, ''), '\A[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g') AS fullname FROM users)
SELECT id, username, CASE WHEN fullname = '' THEN username ELSE fullname END AS author_name FROM n
