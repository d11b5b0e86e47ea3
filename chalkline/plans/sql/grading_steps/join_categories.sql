SELECT section_id, student_name, participation, ytd_quiz, q1_quiz, q2_quiz,
    ytd_test, q1_test, q2_test, exam, ytd_cwhw, q1_cwhw, q2_cwhw
FROM project_columns
JOIN term1_quiz USING (section_id, student_name)
LEFT JOIN term1_test USING (section_id, student_name)
LEFT JOIN term1_coursework USING (section_id, student_name)
