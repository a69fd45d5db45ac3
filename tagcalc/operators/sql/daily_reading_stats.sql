-- Daily feed statistics per tag.
SELECT tag, CAST(ts AS DATE) AS day, count(*) AS rows,
  count(*) FILTER (WHERE value IS NULL) AS nulls,
  count(*) FILTER (WHERE isnan(value) OR isinf(value)) AS nonfinite,
  min(CASE WHEN isfinite(value) THEN value END) AS low,
  max(CASE WHEN isfinite(value) THEN value END) AS high,
  count(*) FILTER (WHERE received_at > ts + INTERVAL 24 HOUR) AS late,
  count(*) - count(DISTINCT (tag, ts, value, received_at)) AS copies
FROM tag_readings GROUP BY tag, CAST(ts AS DATE)
