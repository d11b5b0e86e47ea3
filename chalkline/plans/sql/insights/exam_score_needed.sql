WITH targets AS (
    SELECT section_id, student_name, unnest([70, 80, 90]) AS target_percent,
        0.1 + 0.3 * ytd_cwhw + 0.2 * ytd_quiz + 0.3 * ytd_test AS banked
    FROM term1_report
)
SELECT * EXCLUDE (needed),
    CASE WHEN banked IS NULL THEN 'unknown' WHEN needed <= 1e-9 THEN 'secured'
        WHEN needed > 1 + 1e-9 THEN 'out_of_reach' ELSE 'reachable' END AS outlook,
    CASE outlook WHEN 'secured' THEN 0 WHEN 'reachable' THEN needed END AS needed_score
FROM (SELECT *, (target_percent / 100 - banked) / 0.1 AS needed FROM targets)
