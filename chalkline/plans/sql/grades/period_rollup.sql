WITH periods AS (
    SELECT tab, unnest(['q' || quarter_no, 'term' || term, 'year']) AS period_label
    FROM assessment_catalog
    WHERE quarter_no IS NOT NULL
),
students AS (
    SELECT DISTINCT section_id, student_name,
        unnest(['q1', 'q2', 'q3', 'q4', 'term1', 'term2', 'year']) AS period_label
    FROM counted_scores
    WHERE quarter_no IS NOT NULL
)
SELECT section_id, student_name, period_label, count(*) AS n_items, count(score) AS n_scored,
    sum(weight * score) / sum(weight) FILTER (score IS NOT NULL) AS mean_skipping,
    CASE WHEN n_scored = n_items THEN mean_skipping END AS mean_strict
FROM students
JOIN periods USING (period_label)
LEFT JOIN counted_scores USING (section_id, student_name, tab)
GROUP BY section_id, student_name, period_label
