SELECT section_id, student_name,
    (0.1 + if(ytd_cwhw IS NULL, 0, 0.3) + if(ytd_quiz IS NULL, 0, 0.2)
        + if(ytd_test IS NULL, 0, 0.3) + if(exam IS NULL, 0, 0.1))::DOUBLE AS weight_present,
    list_sum([0.1, 0.3 * ytd_cwhw, 0.2 * ytd_quiz, 0.3 * ytd_test, 0.1 * exam]) / weight_present
        AS provisional_overall,
    concat_ws(',', if(ytd_cwhw IS NULL, 'ytd_cwhw', NULL), if(ytd_quiz IS NULL, 'ytd_quiz', NULL),
        if(ytd_test IS NULL, 'ytd_test', NULL), if(exam IS NULL, 'exam', NULL)) AS missing_parts
FROM term1_report
