-- Daily peak per tag: the largest finite reading of each (tag, date).
SELECT tag, CAST(ts AS DATE) AS day,
       max(CASE WHEN isfinite(value) THEN value END) AS value
FROM tag_readings
GROUP BY tag, CAST(ts AS DATE)
