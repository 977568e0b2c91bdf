-- One blank profile per user without one.
SELECT id AS user_id, '' AS bio, CAST(NULL AS VARCHAR) AS avatar, '' AS website, '' AS twitter, '' AS github, '' AS linkedin
FROM users WHERE id NOT IN (SELECT user_id FROM profiles WHERE user_id IS NOT NULL)
