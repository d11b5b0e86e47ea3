SELECT section_id, student_name,
    count(score) < (SELECT count(*) FROM assessment_catalog WHERE term = 1 AND category = 'quiz')
        OR max(score) FILTER (item_ord = 1) < avg(score) - 1e-9 AS first_dropped,
    if(count(score) < (SELECT count(*) FROM assessment_catalog WHERE term = 1 AND category = 'quiz')
        OR max(score) FILTER (item_ord = 1) < avg(score) - 1e-9,
        avg(score) FILTER (item_ord > 1), avg(score)) AS ytd_quiz
FROM merge_assessment_edits JOIN assessment_catalog USING (tab)
WHERE term = 1 AND category = 'quiz'
GROUP BY section_id, student_name
HAVING bool_or(item_ord = 1)
