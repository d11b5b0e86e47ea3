WITH expected AS (
    SELECT section_id, catalog.tab, student_name, true AS on_roster
    FROM assessment_catalog AS catalog
    JOIN counted_scores AS roster ON roster.term = catalog.term AND roster.item_ord = 1
        AND roster.category = if(catalog.category = 'exam', 'quiz', catalog.category)
)
SELECT section_id, tab, student_name,
    CASE WHEN on_roster IS NULL THEN 'off_roster' WHEN row_no IS NULL THEN 'absent'
        ELSE 'blank' END AS gap_kind,
    score
FROM expected FULL JOIN counted_scores USING (section_id, tab, student_name)
WHERE on_roster IS NULL OR score IS NULL
