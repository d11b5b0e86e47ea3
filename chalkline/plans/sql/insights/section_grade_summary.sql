SELECT section_id, replace(period, '_overall', '') AS period_label, count(*) AS n_students,
    count(grade) AS n_graded, avg(grade) AS mean_grade, min(grade) AS min_grade,
    quantile_cont(grade, 0.25) AS p25, quantile_cont(grade, 0.5) AS p50,
    quantile_cont(grade, 0.75) AS p75, max(grade) AS max_grade
FROM join_terms UNPIVOT INCLUDE NULLS (grade FOR period IN (COLUMNS('_overall$')))
GROUP BY ALL
