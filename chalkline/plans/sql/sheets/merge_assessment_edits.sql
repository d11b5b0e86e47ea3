SELECT section_id, tab, student_name, if(edit_id IS NULL, sheet.score, edits.score) AS score,
    edit_id AS last_edit_id
FROM counted_scores AS sheet
FULL JOIN (SELECT * FROM usable_score_edits WHERE recency = 1) AS edits
    USING (section_id, tab, student_name)
WHERE is_removal IS NOT TRUE
