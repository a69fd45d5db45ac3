-- Result keys stored more than once.
SELECT tag, ts, count(*) AS rows, count(DISTINCT coalesce(CAST(value AS VARCHAR), 'null')) AS distinct_values,
       count(DISTINCT coalesce(CAST(value AS VARCHAR), 'null')) > 1 AS conflicting
FROM calc_history GROUP BY tag, ts HAVING count(*) >= 2
