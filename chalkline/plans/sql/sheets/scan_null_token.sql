WITH cells AS (
    SELECT *, if(chapter_no IS NULL, 1, 2) AS term,
        cell IS NULL OR cell IN ('', if(chapter_no IS NULL, 'NA', '0')) AS is_missing
    FROM homework_entries
    WHERE is_first AND student_name <> 'Total Points'
)
SELECT section_id, header AS column_label, term, count(*) FILTER (is_missing) AS n_missing,
    count(points) FILTER (NOT is_missing) AS n_numbers,
    count(*) FILTER (NOT is_missing AND points IS NULL) AS n_unreadable,
    coalesce(sum(points), 0) AS points_sum
FROM cells
GROUP BY ALL
