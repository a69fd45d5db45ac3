-- Reading tags with no exact catalog entry.
WITH c AS (SELECT DISTINCT tag FROM tag_catalog),
n AS (SELECT lower(trim(tag, ' ')) AS k, count(*) AS m, min(tag) AS t FROM c GROUP BY 1)
SELECT r.tag, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts,
       any_value(CASE WHEN n.m = 1 THEN n.t END) AS near_tag
FROM tag_readings r LEFT JOIN n ON n.k = lower(trim(r.tag, ' '))
WHERE r.tag NOT IN (SELECT tag FROM c)
GROUP BY r.tag
