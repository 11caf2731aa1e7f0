-- Each farmer's current report, typed and filled.
SELECT farmer_id, report_id, district_id, farm_size_ha, fertilizer_kg, crop_yield_kg_ha, rainfall_mm, soil_quality,
    filled_count
FROM gold_farms
