-- Outcome of loading new posts from the edit log, matched on title.
WITH p AS (SELECT DISTINCT id, title FROM posts),
held AS (SELECT title, count(*) AS n FROM p WHERE title IS NOT NULL GROUP BY title),
e AS (SELECT seq, title, CASE WHEN title IS NULL THEN 1 ELSE row_number() OVER (PARTITION BY title ORDER BY seq) END AS nth
      FROM post_edits WHERE source = 'form' AND post_id IS NULL)
SELECT seq, e.title,
  CASE WHEN held.n >= 2 THEN 'ambiguous' WHEN held.n = 1 THEN 'exists' WHEN nth > 1 THEN 'repeat' ELSE 'inserted' END AS outcome
FROM e LEFT JOIN held ON held.title = e.title
