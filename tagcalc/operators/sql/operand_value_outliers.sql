-- Daily operand values outside three interquartile ranges of the quartiles.
WITH items AS (
  SELECT tag AS calc_tag, trim(unnest(string_split(params, ',')), ' ') AS tag
  FROM tag_catalog WHERE tag_class = 'Calc'
), used AS (
  SELECT tag, count(DISTINCT calc_tag) AS calculations FROM items WHERE tag <> '' GROUP BY tag
), daily AS (
  SELECT tag, CAST(ts AS DATE) AS day, max(value) AS value
  FROM tag_readings WHERE isfinite(value) GROUP BY ALL
), quartiles AS (
  SELECT tag, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM daily GROUP BY tag
), ranges AS (
  SELECT tag, q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high,
         1e-9 * greatest(abs(q1), abs(q3)) AS slack
  FROM quartiles
)
SELECT tag, day, value, low, high, calculations
FROM daily JOIN ranges USING (tag) JOIN used USING (tag)
WHERE value < low - slack OR value > high + slack
