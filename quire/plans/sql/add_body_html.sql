-- Escaped content split into paragraphs, single line breaks as <br>.
WITH p AS (SELECT DISTINCT id, content FROM posts)
SELECT id, CASE WHEN content IS NULL THEN '' ELSE array_to_string(list_transform(
  regexp_split_to_array(replace(replace(replace(replace(replace(regexp_replace(content, '\r\n?', chr(10), 'g'), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;'), '\n\n+'), lambda x: '<p>' || replace(x, chr(10), '<br>') || '</p>'), chr(10) || chr(10)) END AS body_html
FROM p
