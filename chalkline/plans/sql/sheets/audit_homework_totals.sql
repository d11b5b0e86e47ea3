WITH totals AS (
    SELECT * FROM homework_entries WHERE student_name = 'Total Points' AND chapter_no IS NULL
),
conflicts AS (
    SELECT section_id FROM totals GROUP BY section_id, item HAVING count(DISTINCT points) > 1
)
SELECT section_id,
    (SELECT count(DISTINCT row_no) FROM totals WHERE section_id = own.section_id) AS n_totals_rows,
    (SELECT count(*) FROM conflicts WHERE section_id = own.section_id) AS n_conflicts,
    (SELECT count(DISTINCT points) FROM totals
        WHERE section_id = own.section_id AND is_first AND cycle_no = 0) AS n_review_totals,
    (SELECT count(points) FROM homework_cells
        WHERE section_id = own.section_id AND score IS NULL) AS n_unscorable
FROM (SELECT DISTINCT section_id FROM homework_sheets) AS own
