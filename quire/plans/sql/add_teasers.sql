-- Word teasers of every excerpt at 10, 15 and 20 words.
WITH p AS (SELECT DISTINCT id, excerpt FROM posts),
w AS (SELECT id, list_filter(regexp_split_to_array(coalesce(excerpt, ''), '[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda x: x <> '') AS w FROM p)
SELECT id, CASE WHEN len(w) > 10 THEN array_to_string(w[1:10], ' ') || ' …' ELSE array_to_string(w, ' ') END AS teaser_10, CASE WHEN len(w) > 15 THEN array_to_string(w[1:15], ' ') || ' …' ELSE array_to_string(w, ' ') END AS teaser_15, CASE WHEN len(w) > 20 THEN array_to_string(w[1:20], ' ') || ' …' ELSE array_to_string(w, ' ') END AS teaser_20 FROM w
