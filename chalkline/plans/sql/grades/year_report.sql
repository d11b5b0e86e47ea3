SELECT section_id, student_name,
    row_number() OVER (PARTITION BY section_id ORDER BY last_name NULLS LAST, student_name)::INT
        AS list_no,
    first_name, last_name, grades.* EXCLUDE (section_id, student_name)
FROM join_terms AS grades JOIN split_full_name USING (section_id, student_name)
