SELECT section_id, student_name, avg(score) FILTER (NOT is_dropped) AS ytd_quiz,
    avg(score) FILTER (NOT is_dropped AND quarter_no = 1) AS q1_quiz,
    avg(score) FILTER (NOT is_dropped AND quarter_no = 2) AS q2_quiz
FROM drop_if_below_mean JOIN assessment_catalog USING (tab)
GROUP BY ALL
