-- English UTC labels of the publication time in three styles.
WITH p AS (SELECT DISTINCT id, published_at AT TIME ZONE 'UTC' AS t FROM posts)
SELECT id, coalesce(strftime(t, '%b %d, %Y'), '') AS short_label, coalesce(strftime(t, '%B %d, %Y'), '') AS long_label,
  coalesce(strftime(t, '%b %d, %Y %H:%M'), '') AS datetime_label FROM p
