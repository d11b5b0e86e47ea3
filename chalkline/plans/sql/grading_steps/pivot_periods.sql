SELECT section_id, student_name,
    avg(score) FILTER (quarter_no = 1) AS q1_quiz, avg(score) FILTER (quarter_no = 2) AS q2_quiz,
    avg(score) FILTER (quarter_no = 3) AS q3_quiz, avg(score) FILTER (quarter_no = 4) AS q4_quiz
FROM counted_scores
WHERE category = 'quiz'
GROUP BY ALL
