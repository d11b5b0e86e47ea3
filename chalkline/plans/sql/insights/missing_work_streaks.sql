WITH class_days AS (
    SELECT section_id, item, count(*) OVER (PARTITION BY section_id) AS n_class_days,
        row_number() OVER (PARTITION BY section_id ORDER BY cycle_no, day_no) AS class_day
    FROM (SELECT DISTINCT section_id, item, cycle_no, day_no FROM classwork_cells
        WHERE points IS NOT NULL)
),
missed AS (
    SELECT *, class_day - row_number() OVER (
        PARTITION BY section_id, student_name ORDER BY class_day
    ) AS run
    FROM classwork_cells JOIN class_days USING (section_id, item)
    WHERE points IS NULL OR points = 0
)
SELECT section_id, student_name, arg_min(item, class_day) AS first_item,
    arg_max(item, class_day) AS last_item, count(*)::INT AS n_days,
    bool_or(class_day = n_class_days) AS is_open
FROM missed
GROUP BY section_id, student_name, run
HAVING n_days >= 3
