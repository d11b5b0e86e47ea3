-- The cells of each student's first classwork row.
SELECT *, points / 4 AS score, CASE WHEN cycle_no < 6 THEN 1 ELSE 2 END AS quarter_no,
    cycle_no = 1 OR item = 'c2d5' AS droppable
FROM classwork_entries
WHERE is_first AND student_name <> 'Total Points'
