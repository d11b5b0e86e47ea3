SELECT section_id, student_name, item, 2 AS term, quarter_no, score
FROM chapter_cells
