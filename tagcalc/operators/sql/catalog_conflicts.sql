-- Distinct definitions of tags defined in more than one way.
WITH d AS (
  SELECT tag, tag_class, calc_type, params, formula, count(*) AS copies
  FROM tag_catalog GROUP BY ALL
)
SELECT * FROM d WHERE tag IN (SELECT tag FROM d GROUP BY tag HAVING count(*) > 1)
