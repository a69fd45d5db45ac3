-- Numbered, trimmed operands of the simple definitions; repeats keep the
-- lowest number and empty items give no row.
WITH defs AS (
  SELECT tag, any_value(calc_type) AS calc_type, any_value(params) AS params
  FROM (SELECT DISTINCT tag, tag_class, calc_type, params, formula
        FROM tag_catalog WHERE tag_class = 'Calc' AND formula IS NULL)
  GROUP BY tag HAVING count(*) = 1
), items AS (
  SELECT tag AS calc_tag, calc_type,
         unnest(generate_series(1, len(string_split(params, ',')))) AS pos,
         unnest(string_split(params, ',')) AS item
  FROM defs
)
SELECT calc_tag, trim(item, ' ') AS tag, CAST(min(pos) AS INTEGER) AS pos
FROM items
WHERE trim(item, ' ') <> ''
GROUP BY calc_tag, trim(item, ' ')
