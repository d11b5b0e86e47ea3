SELECT section_id, student_name, item, score
FROM homework_cells
