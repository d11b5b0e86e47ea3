-- The first-term cells of each student's first homework row, scored against the section's totals.
WITH totals AS (
    SELECT section_id, item, points AS possible
    FROM homework_entries
    WHERE is_first AND student_name = 'Total Points'
)
SELECT *, points / nullif(possible, 0) AS score,
    CASE WHEN cycle_no < 6 THEN 1 ELSE 2 END AS quarter_no
FROM homework_entries LEFT JOIN totals USING (section_id, item)
WHERE is_first AND student_name <> 'Total Points' AND chapter_no IS NULL
