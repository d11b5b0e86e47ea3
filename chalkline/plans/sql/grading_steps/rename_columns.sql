SELECT section_id, student_name, q1_cwhw, q1_quiz, q1_test, q1_overall,
    q2_cwhw, q2_quiz, q2_test, q2_overall, ytd_cwhw AS sem1_cwhw, ytd_quiz AS sem1_quiz,
    ytd_test AS sem1_test, exam AS micro_exam, ytd_overall AS sem1_overall
FROM term1_report
