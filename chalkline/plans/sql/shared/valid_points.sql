SELECT DISTINCT *
FROM schedule_points
WHERE side IN ('demand', 'supply') AND price > 0 AND quantity >= 0
