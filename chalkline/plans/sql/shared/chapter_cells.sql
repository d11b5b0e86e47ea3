-- The chapter cells of each student's first homework row.
SELECT *, coalesce(points, 0) / 4 AS score,
    CASE WHEN chapter_no <= 8 THEN 3 ELSE 4 END AS quarter_no
FROM homework_entries
WHERE is_first AND student_name <> 'Total Points' AND chapter_no IS NOT NULL
