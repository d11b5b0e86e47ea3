SELECT section_id, student_name, header, points, possible
FROM homework_cells
