-- Each finished loan of a scored farm, with the farm's features.
SELECT DISTINCT loan_id, farmer_id, farm_size_ha, fertilizer_kg, crop_yield_kg_ha, rainfall_mm, soil_quality,
    synthetic_agri_cibil, defaulted, farmer_id % 5 = 0 AS is_holdout
FROM loan_history
JOIN gold_farms USING (farmer_id)
WHERE defaulted IN (0, 1)
