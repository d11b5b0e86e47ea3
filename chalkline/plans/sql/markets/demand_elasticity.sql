SELECT * EXCLUDE (side, response), if(abs(response) <= 1e-9, 0, abs(response)) AS elasticity,
    CASE WHEN elasticity = 0 THEN 'perfectly_inelastic' WHEN abs(elasticity - 1) <= 1e-9 THEN 'unit'
        WHEN elasticity > 1 THEN 'elastic' WHEN elasticity < 1 THEN 'inelastic'
        END AS elasticity_class
FROM schedule_steps
WHERE side = 'demand'
