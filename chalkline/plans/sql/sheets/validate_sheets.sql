WITH sheet_rows AS (
    SELECT DISTINCT section_id, 'assessment' AS sheet_kind, tab, row_no, student_name,
        student_name NOT IN ('Total', 'Weight', 'Multiplier') AS is_student,
        score < 0 AS is_negative, false AS is_unreadable
    FROM assessment_rows
    UNION ALL
    SELECT section_id, 'classwork', 'classwork', row_no, student_name,
        student_name <> 'Total Points', bool_or(points < 0), false
    FROM classwork_entries GROUP BY ALL
    UNION ALL
    SELECT section_id, 'homework', 'homework', row_no, student_name,
        student_name <> 'Total Points', bool_or(points < 0),
        bool_or(cell <> 'NA' AND points IS NULL)
    FROM homework_entries GROUP BY ALL
),
checks AS (
    SELECT section_id, sheet_kind, tab, row_no, student_name,
        student_name IS NULL AS blank_name,
        student_name IS NOT NULL AND row_no > min(row_no) OVER (
            PARTITION BY section_id, sheet_kind, tab, student_name
        ) AS repeated_name,
        sheet_kind = 'assessment' AND tab NOT IN (SELECT tab FROM assessment_catalog)
            AS unknown_tab,
        is_student AND len(string_split(student_name, ' ')) <> 2 AS unsplittable_name,
        is_student AND is_negative AS negative_score,
        is_student AND is_unreadable AS unreadable_cell
    FROM sheet_rows
)
SELECT section_id, sheet_kind, tab, row_no, issue, student_name
FROM checks UNPIVOT (applies FOR issue IN (
    blank_name, repeated_name, unknown_tab, unsplittable_name, negative_score, unreadable_cell
))
WHERE applies
