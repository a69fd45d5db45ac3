WITH items AS (
  SELECT tag AS calc_tag, trim(unnest(string_split(params, ',')), ' ') AS operand FROM tag_catalog WHERE tag_class = 'Calc'
)
SELECT DISTINCT calc_tag, operand,
       operand IN (SELECT tag FROM tag_catalog) AS in_catalog,
       operand IN (SELECT tag FROM tag_catalog WHERE tag_class = 'Calc') AS is_calc
FROM items WHERE operand <> '' AND operand NOT IN (SELECT tag FROM tag_readings)
