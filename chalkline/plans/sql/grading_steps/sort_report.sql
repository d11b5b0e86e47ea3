SELECT section_id, student_name,
    row_number() OVER (PARTITION BY section_id ORDER BY last_name NULLS LAST, student_name)::INT
        AS list_no,
    first_name, last_name
FROM term2_quiz JOIN split_full_name USING (section_id, student_name)
