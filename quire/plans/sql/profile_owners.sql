-- Each profile with its account's username, e-mail and label.
SELECT f.id, f.user_id, u.username, u.email, u.username || '''s Profile' AS label FROM profiles f LEFT JOIN users u ON u.id = f.user_id
