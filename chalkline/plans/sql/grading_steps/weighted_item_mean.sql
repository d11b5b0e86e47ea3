SELECT section_id, student_name, quarter_no, total_weight, mean_score
FROM strict_means
WHERE term = 2 AND category = 'quiz' AND NOT is_term
