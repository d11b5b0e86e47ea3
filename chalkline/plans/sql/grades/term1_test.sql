SELECT section_id, student_name, max(mean_score) FILTER (is_term) AS ytd_test,
    max(mean_score) FILTER (quarter_no = 1) AS q1_test,
    max(mean_score) FILTER (quarter_no = 2) AS q2_test
FROM strict_means
WHERE term = 1 AND category = 'test'
GROUP BY ALL
