-- Each run's last write of a pair against the last write before its first,
-- found by joining the log with itself.
WITH runs AS (
  SELECT run_id, tag, ts, count(*) AS writes,
         min(struct_pack(at := written_at, id := write_id)) AS first_write,
         max(struct_pack(at := written_at, id := write_id)) AS last_write
  FROM result_log GROUP BY run_id, tag, ts
), prior AS (
  SELECT r.run_id, r.tag, r.ts, max(struct_pack(at := l.written_at, id := l.write_id)) AS before
  FROM runs r JOIN result_log l ON l.tag = r.tag AND l.ts = r.ts
   AND struct_pack(at := l.written_at, id := l.write_id) < r.first_write
  GROUP BY r.run_id, r.tag, r.ts
)
SELECT r.run_id, r.tag, r.ts, l.value, p.value AS prior_value,
       CASE WHEN p.write_id IS NULL THEN 'added'
            WHEN l.value IS NOT DISTINCT FROM p.value THEN 'same' ELSE 'changed' END AS change,
       r.writes
FROM runs r
JOIN result_log l ON l.write_id = r.last_write.id
LEFT JOIN prior b ON b.run_id = r.run_id AND b.tag = r.tag AND b.ts = r.ts
LEFT JOIN result_log p ON p.write_id = b.before.id
