-- A row per assessment of a category for every student on the category's first tab.
SELECT roster.section_id, roster.student_name, catalog.*, scores.raw_score, scores.score
FROM counted_scores AS roster
JOIN assessment_catalog AS catalog USING (term, category)
LEFT JOIN counted_scores AS scores ON scores.section_id = roster.section_id
    AND scores.student_name = roster.student_name AND scores.tab = catalog.tab
WHERE roster.item_ord = 1
