-- Editing summary per tag.
SELECT tag, count(*) AS edits, min(edited_at) AS first_at, max(edited_at) AS last_at,
       lower(arg_max(op, (edited_at, edit_id))) AS last_op,
       arg_max(editor, (edited_at, edit_id)) AS last_editor,
       count(DISTINCT editor) AS editors
FROM catalog_edits GROUP BY tag
