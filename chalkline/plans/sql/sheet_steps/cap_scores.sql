SELECT section_id, tab, student_name, raw_score, score
FROM counted_scores
