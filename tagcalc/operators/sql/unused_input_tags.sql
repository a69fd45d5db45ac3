WITH items AS (
  SELECT trim(unnest(string_split(params, ',')), ' ') AS tag FROM tag_catalog WHERE tag_class = 'Calc' AND params IS NOT NULL
), inputs AS (
  SELECT DISTINCT tag, tag IN (SELECT tag FROM items WHERE tag <> '') AS used FROM tag_catalog WHERE tag_class <> 'Calc'
), counted AS (
  SELECT i.tag, i.used, count(r.tag) AS readings FROM inputs i LEFT JOIN tag_readings r ON r.tag = i.tag GROUP BY i.tag, i.used
)
SELECT tag, used, readings FROM counted WHERE NOT used OR readings = 0
