-- Readings received more than a day after they were taken.
SELECT tag, CAST(received_at AS DATE) AS arrival_day, count(*) AS late,
       min(CAST(ts AS DATE)) AS oldest_day,
       max(epoch_us(received_at) - epoch_us(ts)) / 3.6e9 AS max_delay_hours
FROM tag_readings WHERE received_at > ts + INTERVAL 24 HOUR
GROUP BY tag, CAST(received_at AS DATE)
