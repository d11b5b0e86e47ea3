WITH firsts AS (
    SELECT * FROM assessment_rows SEMI JOIN assessment_catalog USING (tab)
    WHERE student_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY section_id, tab, student_name ORDER BY row_no) = 1
),
scaled AS (
    SELECT *, max(points) FILTER (student_name = 'Total' AND points > 0) OVER own_tab AS total,
        max(points) FILTER (student_name = 'Multiplier') OVER own_tab AS multiplier
    FROM firsts
    WINDOW own_tab AS (PARTITION BY section_id, tab)
),
expected AS (SELECT *, points * coalesce(multiplier, 1) / total AS expected_score FROM scaled)
SELECT section_id, tab, student_name,
    CASE WHEN score IS NULL THEN 'score_missing' WHEN points IS NULL THEN 'points_missing'
        WHEN expected_score IS NULL THEN 'no_full_marks'
        WHEN multiplier IS NULL THEN 'no_multiplier' ELSE 'mismatch' END AS issue,
    score, expected_score, coalesce(score > 1, false) AS is_capped
FROM expected
WHERE student_name NOT IN ('Total', 'Weight', 'Multiplier') AND coalesce(points, score) IS NOT NULL
    AND coalesce(round(abs(score - expected_score), 9) > 0.005, true)
