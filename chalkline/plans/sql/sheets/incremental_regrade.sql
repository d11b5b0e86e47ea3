WITH marks AS (
    SELECT section_id, student_name, max(score) FILTER (category = 'exam') AS exam,
        if(count(score) FILTER (category = 'test')
            = (SELECT count(*) FROM assessment_catalog WHERE term = 1 AND category = 'test'),
            avg(score) FILTER (category = 'test'), NULL) AS ytd_test
    FROM merge_assessment_edits JOIN assessment_catalog USING (tab)
    WHERE term = 1
    GROUP BY section_id, student_name
),
regraded AS (
    SELECT section_id, student_name, true AS in_new,
        0.1 + 0.3 * ytd_cwhw + 0.2 * ytd_quiz + 0.3 * ytd_test + 0.1 * exam AS new_overall
    FROM stream_quiz_standing
    JOIN marks USING (section_id, student_name)
    LEFT JOIN term1_coursework USING (section_id, student_name)
)
SELECT section_id, student_name,
    CASE WHEN participation IS NULL THEN 'added' WHEN in_new IS NULL THEN 'removed'
        WHEN abs(ytd_overall - new_overall) > 1e-9
            OR (ytd_overall IS NULL) <> (new_overall IS NULL) THEN 'changed' END AS change_kind,
    ytd_overall AS old_overall, new_overall
FROM term1_report FULL JOIN regraded USING (section_id, student_name)
WHERE change_kind IS NOT NULL
