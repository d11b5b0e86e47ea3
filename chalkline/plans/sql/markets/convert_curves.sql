SELECT curve_id,
    CASE WHEN intercept + slope IS NULL OR curve_form IS NULL
            OR curve_form NOT IN ('direct', 'inverse') THEN 'invalid'
        WHEN slope <> 0 THEN 'sloped' WHEN curve_form = 'direct' THEN 'vertical'
        ELSE 'horizontal' END AS curve_shape,
    CASE WHEN curve_shape IN ('sloped', 'vertical')
        THEN if(curve_form = 'direct', intercept, -intercept / slope) END AS direct_intercept,
    CASE WHEN curve_shape IN ('sloped', 'vertical')
        THEN if(curve_form = 'direct', slope, 1 / slope) END AS direct_slope,
    CASE WHEN curve_shape IN ('sloped', 'horizontal')
        THEN if(curve_form = 'inverse', intercept, -intercept / slope) END AS inverse_intercept,
    CASE WHEN curve_shape IN ('sloped', 'horizontal')
        THEN if(curve_form = 'inverse', slope, 1 / slope) END AS inverse_slope
FROM linear_curves
