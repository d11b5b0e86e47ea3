SELECT section_id, student_name, tab,
    row_number() OVER (PARTITION BY section_id, student_name ORDER BY credit_rank)::INT AS pick_no,
    score, points_back
FROM revision_credit
WHERE quarter_no = 4 AND points_back > 1e-9
QUALIFY pick_no <= n_corrections
