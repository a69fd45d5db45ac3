-- One row per (tag, ts): latest arrival wins, then the largest value.
SELECT tag, ts,
  CASE WHEN isfinite(arg_max_null(value, (received_at, value IS NOT NULL, coalesce(value, 0))))
       THEN arg_max_null(value, (received_at, value IS NOT NULL, coalesce(value, 0))) END AS value,
  max(received_at) AS received_at, count(*) AS copies
FROM tag_readings GROUP BY tag, ts
