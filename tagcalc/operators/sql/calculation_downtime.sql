-- At every start or end of a flag on an operand, count the operands whose latest flag is bad.
WITH flags AS (
  SELECT * FROM reading_flags WHERE to_ts IS NULL OR from_ts < to_ts
), items AS (
  SELECT tag AS calc_tag, trim(unnest(string_split(params, ',')), ' ') AS tag FROM tag_catalog WHERE tag_class = 'Calc'
), operands AS (
  SELECT DISTINCT * FROM items WHERE tag <> ''
), times AS (
  SELECT calc_tag, from_ts AS t FROM operands JOIN flags USING (tag)
  UNION
  SELECT calc_tag, to_ts FROM operands JOIN flags USING (tag) WHERE to_ts IS NOT NULL
), latest AS (
  SELECT calc_tag, t, first(quality ORDER BY flagged_at DESC, flag_id DESC) AS quality
  FROM times JOIN operands USING (calc_tag) JOIN flags USING (tag)
  WHERE from_ts <= t AND (to_ts IS NULL OR t < to_ts)
  GROUP BY calc_tag, t, tag
), counted AS (
  SELECT calc_tag, t, count(*) FILTER (quality = 'bad') AS n FROM times LEFT JOIN latest USING (calc_tag, t) GROUP BY calc_tag, t
), numbered AS (
  SELECT *, count(*) FILTER (n = 0) OVER (PARTITION BY calc_tag ORDER BY t) AS healthy,
         lead(t) OVER (PARTITION BY calc_tag ORDER BY t) AS next_t
  FROM counted
)
SELECT calc_tag, min(t) AS from_ts, CASE WHEN count(next_t) = count(*) THEN max(next_t) END AS to_ts, CAST(max(n) AS INTEGER) AS most_bad
FROM numbered WHERE n > 0 GROUP BY calc_tag, healthy
