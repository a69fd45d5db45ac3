WITH units AS (
  SELECT tag, since, first(struct_pack(unit := unit, factor := factor, shift := shift) ORDER BY change_id DESC) AS u
  FROM unit_changes GROUP BY tag, since
)
SELECT r.tag, r.ts, CASE WHEN u IS NULL THEN r.value ELSE r.value * u.factor + u.shift END AS value, r.received_at, u.unit
FROM tag_readings r ASOF LEFT JOIN units ON r.tag = units.tag AND r.ts >= units.since
