SELECT r.tag AS reading_tag, c.tag AS catalog_tag, r.readings
FROM (SELECT tag, count(*) AS readings FROM tag_readings GROUP BY tag) r
JOIN (SELECT DISTINCT tag FROM tag_catalog) c ON lower(trim(r.tag, ' ')) = lower(trim(c.tag, ' '))
WHERE r.tag NOT IN (SELECT tag FROM tag_catalog)
