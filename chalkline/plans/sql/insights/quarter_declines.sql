WITH steps AS (
    SELECT section_id, student_name, unnest([2, 3, 4]) AS quarter_no,
        unnest([q1_overall, q2_overall, q3_overall]) AS grade_before,
        unnest([q2_overall, q3_overall, q4_overall]) AS grade_after
    FROM join_terms
),
largest AS (
    SELECT *, round(grade_before - grade_after, 9) AS fall
    FROM steps
    WHERE fall > 0
    QUALIFY row_number() OVER (
        PARTITION BY section_id, student_name ORDER BY fall DESC, quarter_no
    ) = 1
)
SELECT section_id, student_name,
    row_number() OVER (PARTITION BY section_id ORDER BY fall DESC, student_name)::INT AS fall_rank,
    quarter_no, grade_before, grade_after
FROM largest
QUALIFY fall_rank <= 3
