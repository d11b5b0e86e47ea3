-- The drop rule, run pass by pass: the mean and number of scores with which each pass starts.
WITH RECURSIVE passes AS (
    SELECT section_id, student_name, 1 AS pass_no, avg(score) AS mean, count(*) AS n_kept
    FROM coursework_scores
    GROUP BY section_id, student_name
    UNION ALL
    SELECT section_id, student_name, pass_no + 1, avg(score), count(*)
    FROM passes JOIN coursework_scores USING (section_id, student_name)
    WHERE NOT (droppable AND score < mean - 1e-9)
    GROUP BY section_id, student_name, pass_no, n_kept
    HAVING count(*) < n_kept
)
SELECT *, pass_no = max(pass_no) OVER (PARTITION BY section_id, student_name) AS is_last
FROM passes
