SELECT section_id, student_name, tab, quarter_no, score
FROM roster_scores
WHERE term = 1 AND category = 'quiz'
