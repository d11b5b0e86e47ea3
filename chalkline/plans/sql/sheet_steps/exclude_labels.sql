SELECT section_id, tab, row_no, student_name, score
FROM assessment_rows
WHERE student_name IS NULL OR student_name NOT IN ('Total', 'Weight', 'Multiplier')
