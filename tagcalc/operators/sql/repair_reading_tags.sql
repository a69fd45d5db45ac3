-- Exact catalog matches first, then a unique match by normalised spelling.
WITH listed AS (SELECT DISTINCT tag FROM tag_catalog), near AS (
  SELECT lower(trim(tag, ' ')) AS norm, min(tag) AS tag
  FROM listed GROUP BY lower(trim(tag, ' ')) HAVING count(*) = 1
)
SELECT CASE WHEN r.tag IN (SELECT tag FROM listed) THEN r.tag ELSE coalesce(n.tag, r.tag) END AS tag,
       r.ts, r.value, r.received_at, r.tag AS received_tag
FROM tag_readings r LEFT JOIN near n ON n.norm = lower(trim(r.tag, ' '))
