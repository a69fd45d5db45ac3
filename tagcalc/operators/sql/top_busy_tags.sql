-- The 20 busiest tags by row count, ties by tag.
SELECT CAST(row_number() OVER (ORDER BY n DESC, tag) AS INTEGER) AS rank, tag, n AS readings,
       n / (SELECT count(*) FROM tag_readings) AS share
FROM (SELECT tag, count(*) AS n FROM tag_readings GROUP BY tag)
ORDER BY n DESC, tag LIMIT 20
