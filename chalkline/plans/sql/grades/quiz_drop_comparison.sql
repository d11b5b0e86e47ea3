WITH students AS (
    SELECT section_id, student_name, avg(score) AS plain_mean,
        avg(score) FILTER (item_ord > 1) AS later_mean,
        CASE WHEN max(score) FILTER (item_ord = 1) IS NULL THEN 'blank'
            WHEN max(score) FILTER (item_ord = 1) < avg(score) - 1e-9 THEN 'low'
            WHEN count(score) < count(*) THEN 'forced'
            ELSE 'kept' END AS drop_reason
    FROM roster_scores
    WHERE term = 1 AND category = 'quiz'
    GROUP BY ALL
)
SELECT section_id, student_name, drop_reason, plain_mean,
    if(drop_reason = 'kept', plain_mean, later_mean) AS policy_mean,
    if(drop_reason = 'low', later_mean, plain_mean) AS lenient_mean
FROM students
