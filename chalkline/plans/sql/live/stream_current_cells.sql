SELECT section_id, tab, column_label, student_name, new_value, edited_at, edit_id,
    count(*) OVER cell AS n_edits
FROM (SELECT DISTINCT * FROM score_edits)
WHERE student_name IS NOT NULL AND column_label IS NOT NULL
WINDOW cell AS (PARTITION BY section_id, tab, column_label, student_name)
QUALIFY row_number() OVER (cell ORDER BY edited_at DESC, edit_id DESC) = 1 AND NOT is_removal
