-- Every cell of every distinct homework row.
SELECT *, replace(replace(upper(item), 'TESTREV', 'TestRev'), 'CH_', 'Ch. ') AS header,
    CASE WHEN regexp_full_match(cell, '-?[0-9]+([.][0-9]+)?') THEN cell::DOUBLE END AS points,
    if(item LIKE 'testrev%', 0, try_cast(regexp_extract(item, 'c(\d+)', 1) AS INT)) AS cycle_no,
    if(item LIKE 'testrev%', 0, try_cast(regexp_extract(item, 'd(\d+)', 1) AS INT)) AS day_no,
    try_cast(regexp_extract(item, 'ch_(\d+)', 1) AS INT) AS chapter_no,
    row_no = min(row_no) OVER (PARTITION BY section_id, student_name) AS is_first
FROM (SELECT DISTINCT * FROM homework_sheets)
UNPIVOT INCLUDE NULLS (cell FOR item IN (COLUMNS(* EXCLUDE (section_id, row_no, student_name))))
