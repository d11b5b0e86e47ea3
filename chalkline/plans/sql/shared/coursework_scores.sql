-- All first-term coursework that has a score.
SELECT section_id, student_name, 'classwork' AS sheet_kind, item, cycle_no, score, droppable
FROM classwork_cells WHERE score IS NOT NULL
UNION ALL
SELECT section_id, student_name, 'homework', item, cycle_no, score, droppable
FROM flag_lowest WHERE score IS NOT NULL
