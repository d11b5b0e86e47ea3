-- The changes between directly consecutive valid months.
SELECT * FROM percent_change WHERE previous_period = period_no - 1
