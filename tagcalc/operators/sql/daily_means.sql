-- Every reading's span cut at midnights, and the weighted mean of each date.
WITH clean AS (
  SELECT tag, ts, first(value ORDER BY received_at DESC, value DESC NULLS LAST) AS value
  FROM tag_readings GROUP BY tag, ts
), held AS (
  SELECT * FROM clean WHERE isfinite(value)
), spans AS (
  SELECT tag, value, ts AS start,
         coalesce(lead(ts) OVER (PARTITION BY tag ORDER BY ts), date_trunc('day', ts) + INTERVAL 1 DAY) AS stop
  FROM held
), cut AS (
  SELECT tag, value, start, stop,
         unnest(generate_series(date_trunc('day', start), stop - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS midnight
  FROM spans
), parts AS (
  SELECT tag, CAST(midnight AS DATE) AS day, value,
         epoch_us(least(stop, midnight + INTERVAL 1 DAY)) - epoch_us(greatest(start, midnight)) AS held_us
  FROM cut
)
SELECT tag, day, sum(value * (held_us / 8.64e10)) / sum(held_us / 8.64e10) AS value FROM parts GROUP BY tag, day
