WITH records AS (
    SELECT section_id, 'term1' AS report_kind,
        (row_number() OVER (PARTITION BY section_id ORDER BY student_name))::INT AS record_no,
        student_name, ytd_overall AS overall
    FROM term1_report
    UNION ALL
    SELECT section_id, 'term2', list_no, student_name, sem2_overall FROM term2_report
    UNION ALL
    SELECT section_id, 'year', list_no, student_name, ytd_overall FROM year_report
)
SELECT * REPLACE (nullif(student_name, '') AS student_name) FROM records
