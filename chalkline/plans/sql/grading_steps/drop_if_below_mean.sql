SELECT section_id, student_name, tab, score,
    item_ord = 1 AND (term_mean IS NULL OR score < term_mean - 1e-9) AS is_dropped
FROM partition_mean JOIN assessment_catalog USING (tab)
