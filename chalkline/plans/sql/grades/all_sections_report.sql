WITH sections AS (
    SELECT section_id FROM assessment_rows
    UNION SELECT section_id FROM classwork_sheets
    UNION SELECT section_id FROM homework_sheets
),
grades AS (
    SELECT section_id, 'term1' AS report_kind, student_name, ytd_overall AS grade FROM term1_report
    UNION ALL SELECT section_id, 'term2', student_name, sem2_overall FROM term2_report
    UNION ALL SELECT section_id, 'year', student_name, ytd_overall FROM year_report
)
SELECT section_id, report_kind, count(student_name) AS n_students, count(grade) AS n_graded,
    avg(grade) AS mean_overall
FROM (SELECT section_id, unnest(['term1', 'term2', 'year']) AS report_kind FROM sections)
LEFT JOIN grades USING (section_id, report_kind)
GROUP BY ALL
