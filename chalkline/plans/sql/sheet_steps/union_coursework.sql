SELECT section_id, student_name, 'classwork' AS category, item, quarter_no, score
FROM classwork_cells
UNION ALL
SELECT section_id, student_name, 'homework', item, quarter_no, score
FROM homework_cells
