SELECT section_id, edited_at::DATE AS edit_date, count(*) AS n_edits,
    count(*) FILTER (is_removal) AS n_removals, count(DISTINCT student_name) AS n_students,
    count(*) FILTER (received_at > edited_at + INTERVAL 1 HOUR) AS n_late
FROM (SELECT DISTINCT * FROM score_edits)
GROUP BY ALL
