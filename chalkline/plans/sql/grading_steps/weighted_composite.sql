SELECT section_id, student_name, participation, ytd_cwhw, ytd_quiz, ytd_test, exam, ytd_overall
FROM term1_report
