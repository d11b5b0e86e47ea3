SELECT section_id, student_name, avg(score) AS sem2_cwhw,
    avg(score) FILTER (quarter_no = 3) AS q3_cwhw, avg(score) FILTER (quarter_no = 4) AS q4_cwhw
FROM chapter_cells
GROUP BY ALL
