SELECT section_id, student_name, quarter_no, count(score) AS n_scores, avg(score) AS mean_score
FROM classwork_cells
GROUP BY ALL
