WITH edits AS (
    SELECT section_id, student_name, lower(column_label) AS item, edit_id,
        if(is_removal, NULL, new_value) AS new_points
    FROM score_edits
    WHERE tab = 'Classwork' AND student_name <> 'Total Points'
        AND regexp_full_match(column_label, 'C([1-9]|10)D[1-5]')
    QUALIFY row_number() OVER (
        PARTITION BY section_id, student_name, column_label ORDER BY edited_at DESC, edit_id DESC
    ) = 1
),
cells AS (
    SELECT section_id, student_name, item, if(edit_id IS NULL, points, new_points) AS points,
        count(row_no) OVER (PARTITION BY section_id, student_name) = 0 AS is_new
    FROM classwork_cells FULL JOIN edits USING (section_id, student_name, item)
)
SELECT * FROM cells PIVOT (max(points) FOR item IN (
    c1d1, c1d2, c1d3, c1d4, c1d5, c2d1, c2d2, c2d3, c2d4, c2d5,
    c3d1, c3d2, c3d3, c3d4, c3d5, c4d1, c4d2, c4d3, c4d4, c4d5,
    c5d1, c5d2, c5d3, c5d4, c5d5, c6d1, c6d2, c6d3, c6d4, c6d5,
    c7d1, c7d2, c7d3, c7d4, c7d5, c8d1, c8d2, c8d3, c8d4, c8d5,
    c9d1, c9d2, c9d3, c9d4, c9d5, c10d1, c10d2, c10d3, c10d4, c10d5
))
