-- Stored results of tags whose latest edit is not a delete.
SELECT tag, ts, value FROM calc_history
WHERE tag NOT IN (
  SELECT tag FROM catalog_edits GROUP BY tag
  HAVING lower(arg_max(op, (edited_at, edit_id))) = 'delete')
