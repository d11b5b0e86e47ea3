SELECT section_id, student_name, cycle_no, day_no, points, score
FROM classwork_cells
