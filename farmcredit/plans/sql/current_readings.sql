-- The reading that counts for each station and month, if it names a district, with its usable values.
SELECT station_id, district_id, date_trunc('month', observed_on)::DATE AS observed_month,
    if(isfinite(rainfall_mm) AND rainfall_mm >= 0, rainfall_mm, NULL) AS rain,
    if(soil_quality BETWEEN 1 AND 10, soil_quality, NULL) AS soil
FROM station_readings
QUALIFY row_number() OVER (PARTITION BY station_id, observed_month ORDER BY received_at DESC, reading_id DESC) = 1
    AND district_id IS NOT NULL
