WITH judged AS (
    SELECT section_id, student_name, score AS macro_exam, q3_cwhw, q4_cwhw, sem2_cwhw,
        CASE WHEN list_kind IS NOT NULL THEN 'excluded'
            WHEN score IS NULL OR q4_cwhw IS NULL THEN 'undefined'
            WHEN score > q4_cwhw + 1e-9 THEN 'replaced'
            ELSE 'kept' END AS outcome
    FROM term2_quiz
    LEFT JOIN term2_coursework USING (section_id, student_name)
    LEFT JOIN (SELECT * FROM counted_scores WHERE term = 2 AND category = 'exam')
        USING (section_id, student_name)
    LEFT JOIN (SELECT DISTINCT * FROM student_exceptions WHERE list_kind = 'incomplete_homework')
        USING (section_id, student_name)
)
SELECT section_id, student_name, outcome, macro_exam, q4_cwhw AS q4_before,
    CASE outcome WHEN 'undefined' THEN NULL WHEN 'replaced' THEN macro_exam
        ELSE q4_cwhw END AS q4_after,
    sem2_cwhw AS sem2_before,
    CASE outcome WHEN 'undefined' THEN NULL WHEN 'replaced' THEN (4 * q3_cwhw + 3 * macro_exam) / 7
        ELSE sem2_cwhw END AS sem2_after
FROM judged
