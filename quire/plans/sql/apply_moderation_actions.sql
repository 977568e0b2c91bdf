-- Comment flags after the bulk actions; the latest action listing a comment decides.
WITH a AS (SELECT DISTINCT action_id, ts, comment_id, approve FROM moderation_actions),
l AS (SELECT comment_id, arg_max(approve, (ts, action_id)) AS approve, arg_max(action_id, (ts, action_id)) AS action_id
      FROM a GROUP BY comment_id)
SELECT c.id, coalesce(l.approve, c.active) AS active, c.active AS was_active, l.action_id AS last_action_id
FROM comments c LEFT JOIN l ON l.comment_id = c.id
