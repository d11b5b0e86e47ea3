-- Weighted means per category for each quarter and for the whole term, null if a score is missing.
SELECT section_id, student_name, term, category, quarter_no, grouping(quarter_no) = 1 AS is_term,
    sum(weight) AS total_weight, count(*) - count(score) AS n_missing,
    CASE WHEN count(score) = count(*) THEN sum(weight * score) / sum(weight) END AS mean_score
FROM roster_scores
GROUP BY section_id, student_name, term, category, ROLLUP (quarter_no)
