SELECT section_id, student_name, header, chapter_no, cell
FROM chapter_cells
