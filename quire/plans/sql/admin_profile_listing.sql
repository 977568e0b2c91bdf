-- Profiles with the username of their user.
SELECT f.id, u.username, f.website, f.twitter, f.github FROM profiles f JOIN users u ON u.id = f.user_id
