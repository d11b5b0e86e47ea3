SELECT tab, section_id, count(*) AS n_students, count(*) - count(score) AS n_blank,
    count(*) FILTER (raw_score > 1) AS n_capped, avg(score) AS section_mean,
    sum(sum(score)) OVER everyone / nullif(sum(count(score)) OVER everyone, 0) AS tab_mean,
    sum(sum(score)) OVER others / nullif(sum(count(score)) OVER others, 0) AS others_mean
FROM counted_scores
GROUP BY tab, section_id
WINDOW everyone AS (PARTITION BY tab), others AS (
    PARTITION BY tab ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
