SELECT section_id, student_name, category, tab AS item, term, quarter_no, score FROM counted_scores
UNION ALL BY NAME
SELECT *, 1 AS term FROM union_coursework
UNION ALL BY NAME
SELECT *, 'chapter' AS category FROM assign_period
