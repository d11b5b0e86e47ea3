SELECT DISTINCT section_id, student_name, split_part(student_name, ' ', 1) AS first_name,
    CASE WHEN contains(student_name, ' ')
        THEN array_to_string(string_split(student_name, ' ')[2:], ' ') END AS last_name,
    len(string_split(student_name, ' ')) = 2 AS has_two_parts
FROM counted_scores
