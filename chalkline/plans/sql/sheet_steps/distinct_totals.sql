SELECT DISTINCT section_id, cycle_no, day_no, points AS possible
FROM homework_entries
WHERE student_name = 'Total Points' AND chapter_no IS NULL
