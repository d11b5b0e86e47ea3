SELECT section_id, row_no, student_name, 'totals' AS row_kind
FROM homework_sheets WHERE student_name = 'Total Points'
UNION ALL
SELECT section_id, row_no, student_name, 'student'
FROM homework_sheets WHERE student_name <> 'Total Points'
