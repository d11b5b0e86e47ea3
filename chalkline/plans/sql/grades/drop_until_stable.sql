SELECT section_id, student_name, sheet_kind, item, score,
    min(pass_no) FILTER (score < mean - 1e-9) AS drop_pass,
    coalesce(arg_min(mean, pass_no) FILTER (score < mean - 1e-9), arg_max(mean, pass_no))
        AS compared_mean
FROM coursework_scores JOIN pass_means USING (section_id, student_name)
WHERE droppable
GROUP BY ALL
