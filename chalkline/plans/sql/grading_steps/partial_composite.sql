SELECT section_id, student_name, q1_overall, q2_overall
FROM term1_report
