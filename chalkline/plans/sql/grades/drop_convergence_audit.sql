WITH states AS (
    SELECT passes.section_id, passes.pass_no, student_name,
        min(n_kept) FILTER (own.pass_no <= passes.pass_no) - min(n_kept) AS n_dropped,
        arg_max(mean, own.pass_no) AS mean_after
    FROM (SELECT DISTINCT section_id, pass_no FROM pass_means) AS passes
    JOIN pass_means AS own
        ON own.section_id = passes.section_id AND own.pass_no <= passes.pass_no + 1
    GROUP BY ALL
)
SELECT section_id, pass_no, count(*) AS n_students, count(*) FILTER (n_dropped = 0) AS n_stable,
    sum(n_dropped)::BIGINT AS n_dropped, avg(mean_after) AS mean_after
FROM states
GROUP BY ALL
