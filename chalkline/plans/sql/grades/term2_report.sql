SELECT section_id, student_name, list_no, first_name, last_name, 1::DOUBLE AS participation,
    q3_cwhw, q3_quiz, (0.1 + 0.3 * q3_cwhw + 0.5 * q3_quiz) / 0.9 AS q3_overall,
    q4_after AS q4_cwhw, q4_quiz, (0.1 + 0.3 * q4_after + 0.5 * q4_quiz) / 0.9 AS q4_overall,
    sem2_after AS sem2_cwhw, sem2_quiz, macro_exam,
    0.1 + 0.3 * sem2_after + 0.5 * sem2_quiz + 0.1 * macro_exam AS sem2_overall
FROM sort_report
JOIN term2_quiz USING (section_id, student_name)
JOIN exam_replacement_audit USING (section_id, student_name)
LEFT JOIN term2_coursework USING (section_id, student_name)
