-- Formula-path definitions with spaces removed from the formula.
SELECT tag, any_value(params) AS params, replace(any_value(formula), ' ', '') AS formula_compact
FROM (SELECT DISTINCT tag, tag_class, calc_type, params, formula FROM tag_catalog
      WHERE tag_class = 'Calc' AND calc_type = 'Custom' AND formula IS NOT NULL)
GROUP BY tag HAVING count(*) = 1
