-- Each uploaded farm record with its filled measures and score.
SELECT file_name, farmer_id, district_id, farm_size_ha, fertilizer_kg, crop_yield_kg_ha, rainfall_mm, soil_quality,
    synthetic_agri_cibil
FROM scored_records
WHERE kind = 'upload'
