WITH taken AS (
    SELECT a.tab AS tab_a, b.tab AS tab_b, count(*) AS n_students,
        if(count(DISTINCT a.score) > 1 AND count(DISTINCT b.score) > 1,
            corr(a.score, b.score), NULL) AS correlation
    FROM counted_scores AS a JOIN counted_scores AS b USING (section_id, student_name)
    WHERE a.score IS NOT NULL AND b.score IS NOT NULL
    GROUP BY ALL
),
pairs AS (
    SELECT a.tab AS tab_a, b.tab AS tab_b
    FROM assessment_catalog AS a JOIN assessment_catalog AS b ON a.tab < b.tab
)
SELECT tab_a, tab_b, coalesce(n_students, 0) AS n_students,
    if(abs(correlation) <= 1e-9, 0, correlation) AS correlation
FROM pairs LEFT JOIN taken USING (tab_a, tab_b)
