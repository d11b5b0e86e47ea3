SELECT section_id, student_name, participation, term1.* EXCLUDE (section_id, student_name),
    q3_cwhw, q3_quiz, q3_overall, q4_cwhw, q4_quiz, q4_overall,
    sem2_cwhw, sem2_quiz, macro_exam, sem2_overall, (sem1_overall + sem2_overall) / 2 AS ytd_overall
FROM rename_columns AS term1 LEFT JOIN term2_report USING (section_id, student_name)
