-- Every cell of every distinct classwork row.
SELECT *, upper(item) AS header,
    regexp_extract(item, 'c(\d+)', 1)::INT AS cycle_no,
    regexp_extract(item, 'd(\d+)', 1)::INT AS day_no,
    row_no = min(row_no) OVER (PARTITION BY section_id, student_name) AS is_first
FROM (SELECT DISTINCT * FROM classwork_sheets)
UNPIVOT INCLUDE NULLS (points FOR item IN (COLUMNS(* EXCLUDE (section_id, row_no, student_name))))
