-- Curves as quantity = a + b * price.
SELECT curve_id, market_id, segment, side, direct_intercept AS a, direct_slope AS b
FROM linear_curves JOIN convert_curves USING (curve_id)
WHERE side IN ('demand', 'supply') AND direct_slope IS NOT NULL
