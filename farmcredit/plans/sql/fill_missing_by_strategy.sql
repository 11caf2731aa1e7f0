-- Farms with a yield; size filled by its mean, fertilizer by 0, rain and soil by their medians.
SELECT farmer_id,
    coalesce(farm_size_ha, avg(farm_size_ha) OVER (), 0) AS farm_size_ha,
    coalesce(fertilizer_kg, 0) AS fertilizer_kg,
    crop_yield_kg_ha,
    coalesce(rainfall_mm, median(rainfall_mm) OVER (), 0) AS rainfall_mm,
    coalesce(soil_quality, median(soil_quality) OVER (), 0) AS soil_quality,
    (4 - list_count([farm_size_ha, fertilizer_kg, rainfall_mm, soil_quality]))::INT AS filled_count
FROM farm_records
WHERE kind = 'current' AND crop_yield_kg_ha IS NOT NULL
