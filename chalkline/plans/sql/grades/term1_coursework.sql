WITH students AS (
    SELECT section_id, student_name FROM classwork_cells
    UNION
    SELECT section_id, student_name FROM homework_cells
),
kept AS (
    SELECT * FROM coursework_scores JOIN pass_means USING (section_id, student_name)
    WHERE is_last AND NOT (droppable AND score < mean - 1e-9)
)
SELECT section_id, student_name, avg(score) AS ytd_cwhw,
    avg(score) FILTER (cycle_no < 6) AS q1_cwhw, avg(score) FILTER (cycle_no >= 6) AS q2_cwhw
FROM students LEFT JOIN kept USING (section_id, student_name)
GROUP BY ALL
