WITH sheet_rows AS (
    SELECT section_id, 'assessment' AS sheet_kind, tab, row_no, student_name,
        [points, score] AS numbers, list_count(numbers) AS n_filled
    FROM assessment_rows
    UNION
    SELECT section_id, 'classwork', 'In-class Work', row_no, student_name,
        list_value(*COLUMNS('^c[0-9]')) AS numbers, list_count(numbers)
    FROM classwork_sheets
    UNION
    SELECT section_id, 'homework', 'Practice/Home', row_no, student_name,
        [cell::DOUBLE FOR cell IN cells IF regexp_full_match(cell, '-?[0-9]+([.][0-9]+)?')],
        len([cell FOR cell IN cells IF cell <> ''])
    FROM (SELECT *, list_value(*COLUMNS('^(c[0-9]|testrev|ch_)')) AS cells FROM homework_sheets)
)
SELECT section_id, sheet_kind, tab, row_no, nullif(student_name, '') AS student_name,
    n_filled::INT AS n_filled, coalesce(list_sum(numbers), 0) AS cell_sum
FROM sheet_rows
