SELECT section_id, student_name, tab, quarter_no, score, weight * (1 - score) / 3 AS points_back,
    row_number() OVER (
        PARTITION BY section_id, student_name
        ORDER BY round(points_back, 9) DESC NULLS LAST, item_ord
    )::INT AS credit_rank,
    CASE WHEN list_kind IS NULL THEN 2 ELSE 1 END AS n_corrections
FROM roster_scores
LEFT JOIN (SELECT DISTINCT * FROM student_exceptions WHERE list_kind = 'one_correction')
    USING (section_id, student_name)
WHERE term = 2 AND category = 'quiz'
