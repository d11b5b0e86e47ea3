SELECT * FROM term1_report
