WITH quizzes AS (
    SELECT section_id, student_name, avg(score) AS undropped_quiz,
        if(count(score) < count(*) OR max(raw_score) FILTER (item_ord = 1) < avg(raw_score) - 1e-9,
            avg(raw_score) FILTER (item_ord > 1), avg(raw_score)) AS uncapped_quiz
    FROM roster_scores WHERE term = 1 AND category = 'quiz' GROUP BY ALL
),
tests AS (
    SELECT section_id, student_name, avg(score) AS lenient_test,
        if(count(score) = count(*), avg(raw_score), NULL) AS uncapped_test
    FROM roster_scores WHERE term = 1 AND category = 'test' GROUP BY ALL
),
regraded AS (
    SELECT section_id, student_name, ytd_overall,
        unnest(['current', 'no_drops', 'uncapped', 'skip_missing_tests', 'exam_heavy'])
            AS policy_name,
        unnest([
            ytd_overall,
            0.1 + 0.3 * mean + 0.2 * undropped_quiz + 0.3 * ytd_test + 0.1 * exam,
            0.1 + 0.3 * ytd_cwhw + 0.2 * uncapped_quiz + 0.3 * uncapped_test + 0.1 * raw_score,
            0.1 + 0.3 * ytd_cwhw + 0.2 * ytd_quiz + 0.3 * lenient_test + 0.1 * exam,
            0.1 + 0.2 * ytd_cwhw + 0.2 * ytd_quiz + 0.3 * ytd_test + 0.2 * exam
        ]) AS policy_overall
    FROM term1_report
    JOIN quizzes USING (section_id, student_name)
    LEFT JOIN tests USING (section_id, student_name)
    LEFT JOIN (SELECT * FROM pass_means WHERE pass_no = 1) USING (section_id, student_name)
    LEFT JOIN (SELECT * FROM counted_scores WHERE term = 1 AND category = 'exam')
        USING (section_id, student_name)
)
SELECT section_id, student_name, policy_name, policy_overall,
    CASE WHEN policy_overall - ytd_overall > 1e-9 THEN 'up'
        WHEN policy_overall - ytd_overall < -1e-9 THEN 'down'
        WHEN policy_overall - ytd_overall IS NOT NULL THEN 'same' END AS movement
FROM regraded
