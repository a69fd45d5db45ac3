-- One row per tag with its route through the engine.
WITH d AS (SELECT DISTINCT tag, tag_class, calc_type, params, formula FROM tag_catalog),
n AS (SELECT tag, count(*) AS defs FROM d GROUP BY tag)
SELECT d.tag, tag_class, calc_type, params, formula,
  CASE WHEN tag_class = 'Calc' AND formula IS NULL THEN 'simple'
       WHEN tag_class = 'Calc' AND calc_type = 'Custom' AND formula IS NOT NULL THEN 'formula'
       WHEN tag_class = 'Calc' THEN 'ignored' ELSE 'input' END AS route
FROM d JOIN n USING (tag) WHERE defs = 1
UNION ALL
SELECT tag, NULL, NULL, NULL, NULL, 'conflict' FROM n WHERE defs > 1
