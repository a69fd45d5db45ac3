-- Gap-filled grid of the simple calculations, via a calendar-free spine join.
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
)
SELECT calc_tag, calc_type, tag, pos, day, value FROM grid
