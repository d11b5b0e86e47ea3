SELECT section_id, student_name, item, cycle_no, score,
    row_number() OVER (
        PARTITION BY section_id, student_name, cycle_no ORDER BY score NULLS LAST, day_no, item
    )::INT AS cycle_rank
FROM homework_cells
