SELECT section_id, student_name,
    if(bool_or(category = 'quiz' AND item_ord = 1 AND term = 1), 'left', 'joined') AS change_kind,
    count(score) FILTER (term = 1) AS n_term1_scores,
    count(score) FILTER (term = 2) AS n_term2_scores
FROM counted_scores
GROUP BY ALL
HAVING count(*) FILTER (category = 'quiz' AND item_ord = 1) = 1
