-- All comments, newest first.
SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS position, id, post_id,
       created_at AT TIME ZONE 'UTC' AS created_at
FROM comments
