-- Readings that are NaN, infinite or beyond 1e11 in size.
SELECT tag, ts, value, received_at,
  CASE WHEN isnan(value) THEN 'nan' WHEN isinf(value) THEN 'infinite' ELSE 'too_large' END AS kind
FROM tag_readings WHERE isnan(value) OR isinf(value) OR abs(value) > 1e11
