-- Comments nobody has moderated, with the decisions on comments of nearly the same words.
WITH last AS (SELECT comment_id, max_by(approve, (ts, action_id)) AS approve FROM moderation_actions GROUP BY comment_id),
c AS (SELECT id, last.comment_id IS NOT NULL AS decided, coalesce(approve, active) AS active,
    list_sort(list_distinct(list_transform(regexp_extract_all(content, '[\p{L}\p{Nd}]+'), lambda w: lower(w)))) AS words
  FROM comments LEFT JOIN last ON comment_id = id),
s AS (SELECT words, count(*) FILTER (WHERE active) AS approved, count(*) FILTER (WHERE NOT active) AS rejected FROM c WHERE decided GROUP BY words),
o AS (SELECT DISTINCT words FROM c WHERE NOT decided AND len(words) > 0),
v AS (SELECT o.words, sum(approved)::BIGINT AS approved, sum(rejected)::BIGINT AS rejected
  FROM o JOIN s ON 5 * len(o.words) >= 4 * len(s.words) AND 5 * len(s.words) >= 4 * len(o.words)
    AND 9 * len(list_intersect(o.words, s.words)) >= 4 * (len(o.words) + len(s.words))
  GROUP BY o.words)
SELECT id, approved, rejected, CASE WHEN approved > rejected THEN 'approve' WHEN approved < rejected THEN 'reject' END AS suggestion
FROM c JOIN v USING (words) WHERE NOT decided
