SELECT section_id, student_name, participation,
    q1_cwhw, q1_quiz, q1_test,
    (0.1 + 0.3 * q1_cwhw + 0.2 * q1_quiz + 0.3 * q1_test) / 0.9 AS q1_overall,
    q2_cwhw, q2_quiz, q2_test,
    (0.1 + 0.3 * q2_cwhw + 0.2 * q2_quiz + 0.3 * q2_test) / 0.9 AS q2_overall,
    ytd_cwhw, ytd_quiz, ytd_test, exam,
    0.1 + 0.3 * ytd_cwhw + 0.2 * ytd_quiz + 0.3 * ytd_test + 0.1 * exam AS ytd_overall
FROM join_categories
