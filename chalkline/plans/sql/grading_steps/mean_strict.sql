SELECT section_id, student_name, quarter_no, n_missing, mean_score
FROM strict_means
WHERE term = 1 AND category = 'test' AND NOT is_term
