SELECT count(*) FILTER (pass_no = 1) AS n_students, count(*) FILTER (is_last) AS n_stable
FROM pass_means
