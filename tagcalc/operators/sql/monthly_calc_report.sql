-- Results in force by calendar month, ranking the writes of each pair.
WITH newest AS (
  SELECT tag, ts, CASE WHEN isfinite(value) THEN value END AS value
  FROM result_log
  QUALIFY row_number() OVER (PARTITION BY tag, ts ORDER BY written_at DESC, write_id DESC) = 1
)
SELECT tag, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS results,
       count(*) - count(value) AS missing, sum(value) AS total, avg(value) AS mean,
       min(value) AS low, max(value) AS high
FROM newest GROUP BY ALL
