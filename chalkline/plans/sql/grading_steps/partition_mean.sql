SELECT *,
    CASE WHEN bool_and(score IS NOT NULL) OVER student THEN avg(score) OVER student END
        AS term_mean,
    avg(score) OVER (PARTITION BY section_id, student_name, quarter_no) AS quarter_mean
FROM align_to_roster
WINDOW student AS (PARTITION BY section_id, student_name)
