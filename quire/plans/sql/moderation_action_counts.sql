-- Per bulk action: comments selected and changed, and the confirmation message.
WITH a AS (SELECT DISTINCT action_id, ts, actor_id, comment_id, approve FROM moderation_actions),
x AS (SELECT a.action_id, a.approve,
        coalesce(lag(a.approve) OVER (PARTITION BY a.comment_id ORDER BY a.ts, a.action_id), c.active) AS before
      FROM a JOIN comments c ON c.id = a.comment_id),
per AS (SELECT action_id, count(*) AS selected, count(*) FILTER (WHERE approve IS DISTINCT FROM before) AS changed FROM x GROUP BY action_id),
h AS (SELECT action_id, any_value(ts) AS ts, any_value(actor_id) AS actor_id, any_value(approve) AS approve FROM a GROUP BY action_id)
SELECT h.action_id, h.ts AT TIME ZONE 'UTC' AS ts, h.actor_id, h.approve, coalesce(per.selected, 0) AS selected,
  coalesce(per.changed, 0) AS changed,
  CAST(coalesce(per.selected, 0) AS VARCHAR) || ' comments ' || CASE WHEN h.approve THEN 'approved' ELSE 'rejected' END || '.' AS message
FROM h LEFT JOIN per ON per.action_id = h.action_id
