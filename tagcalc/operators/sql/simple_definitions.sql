-- Simple-path definitions: class exactly 'Calc', no formula, copies once,
-- tags with two different such rows left out.
SELECT tag, any_value(calc_type) AS calc_type, any_value(params) AS params
FROM (SELECT DISTINCT tag, tag_class, calc_type, params, formula
      FROM tag_catalog WHERE tag_class = 'Calc' AND formula IS NULL)
GROUP BY tag
HAVING count(*) = 1
