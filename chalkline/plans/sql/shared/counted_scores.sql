-- Each student's first row on each catalog tab.
SELECT section_id, student_name, row_no, catalog.*, score AS raw_score,
    CASE WHEN score > 1 THEN 1 ELSE score END AS score
FROM assessment_rows JOIN assessment_catalog AS catalog USING (tab)
WHERE student_name NOT IN ('Total', 'Weight', 'Multiplier')
QUALIFY row_number() OVER (PARTITION BY section_id, tab, student_name ORDER BY row_no) = 1
