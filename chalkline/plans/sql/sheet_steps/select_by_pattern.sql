SELECT section_id, row_no, student_name, COLUMNS('^ch_')
FROM homework_sheets
