SELECT section_id, student_name, max(mean_score) FILTER (is_term) AS sem2_quiz,
    max(mean_score) FILTER (quarter_no = 3) AS q3_quiz,
    max(mean_score) FILTER (quarter_no = 4) AS q4_quiz
FROM strict_means
WHERE term = 2 AND category = 'quiz'
GROUP BY ALL
