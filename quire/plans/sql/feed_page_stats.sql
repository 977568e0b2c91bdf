-- One row per home feed page with counts and neighbour links.
WITH p AS (SELECT DISTINCT * FROM posts),
v AS (SELECT * FROM p WHERE status = 'published' AND author_id IN (SELECT id FROM users) AND category_id IN (SELECT id FROM categories)),
n AS (SELECT count(*) AS total_rows, CAST(greatest(1, ceil(count(*) / 6.0)) AS INTEGER) AS num_pages FROM v)
SELECT CAST(g.page AS INTEGER) AS page, total_rows, num_pages, num_pages > 1 AS is_paginated, g.page > 1 AS has_previous,
  g.page < num_pages AS has_next, CAST(CASE WHEN g.page > 1 THEN g.page - 1 END AS INTEGER) AS previous_page,
  CAST(CASE WHEN g.page < num_pages THEN g.page + 1 END AS INTEGER) AS next_page
FROM n, LATERAL (SELECT unnest(generate_series(1, n.num_pages)) AS page) g
