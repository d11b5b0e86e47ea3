WITH edits AS (
    SELECT section_id, student_name, lower(replace(column_label, '. ', '_')) AS item, edit_id,
        string_split(abs(new_value)::VARCHAR, 'e') AS parts, replace(parts[1], '.', '') AS digits,
        if(is_removal, NULL, if(signbit(new_value), '-', '') || CASE
            WHEN parts[2]::INT < 0 THEN '0.' || repeat('0', -1 - parts[2]::INT) || digits
            WHEN parts[2]::INT > 0 THEN rpad(digits, 1 + parts[2]::INT, '0')
            ELSE regexp_replace(parts[1], '[.]0$', '') END) AS new_cell
    FROM score_edits
    WHERE tab = 'Homework' AND student_name <> 'Total Points' AND regexp_full_match(
        column_label, 'C([1-9]|10)D[1-3]|TestRev[1-3]|Ch[.] ([5-9]|10|11)'
    )
    QUALIFY row_number() OVER (
        PARTITION BY section_id, student_name, column_label ORDER BY edited_at DESC, edit_id DESC
    ) = 1
),
cells AS (
    SELECT section_id, student_name, item, if(edit_id IS NULL, cell, new_cell) AS cell,
        count(row_no) OVER (PARTITION BY section_id, student_name) = 0 AS is_new
    FROM (SELECT * FROM homework_entries WHERE is_first AND student_name <> 'Total Points')
    FULL JOIN edits USING (section_id, student_name, item)
)
SELECT * FROM cells PIVOT (max(cell) FOR item IN (
    c1d1, c1d2, c1d3, c2d1, c2d2, c2d3, c3d1, c3d2, c3d3, c4d1, c4d2, c4d3, c5d1, c5d2, c5d3,
    c6d1, c6d2, c6d3, c7d1, c7d2, c7d3, c8d1, c8d2, c8d3, c9d1, c9d2, c9d3, c10d1, c10d2, c10d3,
    testrev1, testrev2, testrev3, ch_5, ch_6, ch_7, ch_8, ch_9, ch_10, ch_11
))
