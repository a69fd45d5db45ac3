-- Each version ends at the earliest later edit of its tag, found by a search.
WITH counted AS (
  SELECT * FROM catalog_edits e
  WHERE NOT EXISTS (SELECT 1 FROM catalog_edits o WHERE o.tag = e.tag AND o.edited_at = e.edited_at AND o.edit_id > e.edit_id)
), versions AS (
  SELECT DISTINCT tag, tag_class, calc_type, params, formula, CAST(NULL AS TIMESTAMP) AS valid_from, CAST(NULL AS BIGINT) AS edit_id FROM tag_catalog
  UNION ALL
  SELECT tag, tag_class, calc_type, params, formula, edited_at, edit_id FROM counted WHERE lower(op) <> 'delete'
)
SELECT tag, tag_class, calc_type, params, formula, valid_from,
       (SELECT min(edited_at) FROM catalog_edits e WHERE e.tag = v.tag AND (v.valid_from IS NULL OR e.edited_at > v.valid_from)) AS valid_to, edit_id
FROM versions v
