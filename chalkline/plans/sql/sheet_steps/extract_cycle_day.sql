SELECT section_id, student_name, header, cycle_no, day_no, points
FROM classwork_cells
