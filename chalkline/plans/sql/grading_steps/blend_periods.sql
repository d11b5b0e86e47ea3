SELECT section_id, student_name, q3_cwhw, q4_cwhw, (4 * q3_cwhw + 3 * q4_cwhw) / 7 AS sem2_cwhw
FROM term2_report
