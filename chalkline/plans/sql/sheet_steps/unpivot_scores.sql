SELECT section_id, student_name, item,
    row_number() OVER (PARTITION BY section_id, student_name ORDER BY cycle_no, day_no)::INT
        AS item_ord,
    points
FROM classwork_cells
