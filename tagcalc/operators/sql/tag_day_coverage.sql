-- Span, active days and gaps of every reporting tag.
WITH d AS (
  SELECT tag, CAST(ts AS DATE) AS day, max(CASE WHEN isfinite(value) THEN value END) AS value
  FROM tag_readings GROUP BY ALL
), g AS (
  SELECT *, coalesce(datediff('day', lag(day) OVER (PARTITION BY tag ORDER BY day), day) - 1, 0) AS gap FROM d
)
SELECT tag, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS active_days,
       CAST(sum(gap) AS INTEGER) AS gap_days, CAST(max(gap) AS INTEGER) AS longest_gap,
       CAST(count(*) FILTER (WHERE value IS NULL) AS INTEGER) AS null_days
FROM g GROUP BY tag
