-- Simple calculations with plain aggregates over the gap-filled grid:
-- sums, products and counts instead of ordered folds.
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
), daily AS (
  SELECT tag, CAST(ts AS DATE) AS day,
         max(CASE WHEN isfinite(value) THEN value END) AS value
  FROM tag_readings GROUP BY tag, CAST(ts AS DATE)
), ops AS (
  SELECT calc_tag, calc_type, trim(item, ' ') AS tag, min(pos) AS pos
  FROM items WHERE trim(item, ' ') <> ''
  GROUP BY calc_tag, calc_type, trim(item, ' ')
), kept AS (
  SELECT o.*, min(pos) OVER (PARTITION BY calc_tag) AS first_pos
  FROM ops o WHERE tag IN (SELECT tag FROM daily)
), spine AS (
  SELECT DISTINCT k.calc_tag, d.day FROM kept k JOIN daily d ON d.tag = k.tag
), grid AS (
  SELECT k.calc_tag, k.calc_type, k.tag, CAST(k.pos AS INTEGER) AS pos, s.day,
         k.pos = k.first_pos AS is_head, d.value
  FROM kept k JOIN spine s ON s.calc_tag = k.calc_tag
  LEFT JOIN daily d ON d.tag = k.tag AND d.day = s.day
), agg AS (
  SELECT calc_tag, calc_type, day,
         count(*) AS n, count(value) AS n_present,
         sum(value) AS s_all,
         max(CASE WHEN is_head THEN value END) AS head,
         sum(CASE WHEN NOT is_head THEN value END) AS s_tail,
         product(value) AS p_all,
         sum(CASE WHEN pos > 1 THEN value END) AS s_after,
         product(CASE WHEN pos > 1 THEN value END) AS p_after,
         count(CASE WHEN pos > 1 THEN 1 END) AS n_after
  FROM grid GROUP BY calc_tag, calc_type, day
), res AS (
  SELECT calc_tag, calc_type, day,
    CASE calc_type
      WHEN '+' THEN CASE WHEN n_present = n THEN s_all END
      WHEN 'Sum' THEN coalesce(s_all, 0)
      WHEN '-' THEN CASE WHEN n_present = n THEN head - coalesce(s_after, 0) END
      WHEN 'Difference' THEN coalesce(head, 0) - coalesce(s_tail, 0)
      WHEN '*' THEN CASE WHEN n_present = n THEN p_all END
      WHEN 'Product' THEN coalesce(p_all, 1)
      WHEN '/' THEN CASE WHEN n_present = n
                         THEN head / nullif(CASE WHEN n_after = 0 THEN 1 ELSE p_after END, 0) END
    END AS value
  FROM agg
  WHERE calc_type IN ('+', 'Sum', '-', 'Difference', '*', 'Product', '/')
)
SELECT calc_tag, calc_type, day, CASE WHEN isfinite(value) THEN value + 0.0 END AS value FROM res
