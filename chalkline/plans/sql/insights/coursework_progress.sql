SELECT section_id, student_name, cycle_no, count(score) AS n_scores, avg(score) AS cycle_mean,
    sum(sum(score)) OVER so_far / nullif(sum(count(score)) OVER so_far, 0) AS running_mean,
    sum(sum(score)) OVER section / nullif(sum(count(score)) OVER section, 0) AS section_mean
FROM (SELECT section_id, student_name, unnest(range(1, 11))::INT AS cycle_no FROM term1_coursework)
LEFT JOIN coursework_scores USING (section_id, student_name, cycle_no)
GROUP BY section_id, student_name, cycle_no
WINDOW so_far AS (PARTITION BY section_id, student_name ORDER BY cycle_no),
    section AS (PARTITION BY section_id, cycle_no)
