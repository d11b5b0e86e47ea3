SELECT section_id, student_name, outcome = 'excluded' AS is_excluded, macro_exam, q4_before,
    q4_after AS q4_cwhw
FROM exam_replacement_audit
