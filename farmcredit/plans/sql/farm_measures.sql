-- A row per farm record and measure, filled and scaled within the records of its kind.
WITH measures AS (
    SELECT kind, record_no, farmer_id,
        unnest(['crop_yield_kg_ha', 'soil_quality', 'rainfall_mm', 'fertilizer_kg', 'farm_size_ha']) AS measure_name,
        unnest([crop_yield_kg_ha, soil_quality, rainfall_mm, fertilizer_kg, farm_size_ha]) AS given,
        unnest([0.30, 0.25, 0.20, 0.15, 0.10]::DOUBLE[]) AS weight
    FROM farm_records
), filled AS (
    SELECT *, coalesce(given, fill_value) AS measure_value
    FROM measures
    JOIN (SELECT kind, measure_name, coalesce(median(given), 0) AS fill_value FROM measures GROUP BY ALL)
        USING (kind, measure_name)
)
SELECT *, min(measure_value) OVER same_measure AS minimum, max(measure_value) OVER same_measure AS maximum,
    if(minimum = maximum, 0.5, (measure_value - minimum) / (maximum - minimum)) AS scaled
FROM filled
WINDOW same_measure AS (PARTITION BY kind, measure_name)
