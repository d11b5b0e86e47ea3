SELECT section_id, tab, student_name, term, category, item_ord, score
FROM counted_scores
