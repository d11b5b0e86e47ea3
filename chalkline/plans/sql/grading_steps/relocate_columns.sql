SELECT section_id, student_name, q3_overall, q4_overall, sem2_overall, participation,
    q3_cwhw, q3_quiz, q4_cwhw, q4_quiz, sem2_cwhw, sem2_quiz, macro_exam
FROM term2_report
