-- Catalog after the edit log: latest edit per tag decides.
WITH latest AS (
  SELECT tag, arg_max(edit_id, (edited_at, edit_id)) AS edit_id FROM catalog_edits GROUP BY tag
), e AS (
  SELECT c.* FROM catalog_edits c JOIN latest USING (tag, edit_id)
)
SELECT DISTINCT tag, tag_class, calc_type, params, formula, CAST(NULL AS BIGINT) AS last_edit_id
FROM tag_catalog WHERE tag NOT IN (SELECT tag FROM latest)
UNION ALL
SELECT tag, tag_class, calc_type, params, formula, edit_id FROM e
WHERE lower(op) IN ('insert', 'update')
