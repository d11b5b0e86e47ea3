-- Each edit of a student's score on a catalog tab, once, numbered from the last backwards.
SELECT *, CASE WHEN is_removal THEN NULL WHEN new_value > 1 THEN 1 ELSE new_value END AS score,
    row_number() OVER (
        PARTITION BY section_id, tab, student_name ORDER BY edited_at DESC, edit_id DESC
    ) AS recency
FROM (SELECT DISTINCT * FROM score_edits) JOIN assessment_catalog USING (tab)
WHERE column_label = 'score' AND student_name NOT IN ('Total', 'Weight', 'Multiplier')
