SELECT assessment_rows.*
FROM assessment_rows JOIN assessment_catalog USING (tab)
WHERE term = 1 AND category = 'quiz' AND item_ord = 1
