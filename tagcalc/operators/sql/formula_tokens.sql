-- Display tokens of each formula: operator characters and runs of others.
WITH f AS (
  SELECT tag, replace(any_value(formula), ' ', '') AS c
  FROM (SELECT DISTINCT tag, tag_class, calc_type, params, formula FROM tag_catalog
        WHERE tag_class = 'Calc' AND calc_type = 'Custom' AND formula IS NOT NULL)
  GROUP BY tag HAVING count(*) = 1
), t AS (
  SELECT tag, regexp_extract_all(c, '[()+*/-]|[^()+*/-]+') AS toks FROM f
)
SELECT tag AS calc_tag, CAST(unnest(generate_series(1, len(toks))) AS INTEGER) AS pos,
       unnest(toks) AS token
FROM t WHERE len(toks) > 0
