SELECT section_id, student_name, 1::DOUBLE AS participation, score AS exam
FROM term1_quiz
LEFT JOIN (SELECT * FROM counted_scores WHERE term = 1 AND category = 'exam')
    USING (section_id, student_name)
