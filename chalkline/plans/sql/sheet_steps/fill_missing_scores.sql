SELECT section_id, student_name, chapter_no, cell, coalesce(points, 0) AS points
FROM chapter_cells
