SELECT section_id, student_name, header, points, droppable
FROM classwork_cells
