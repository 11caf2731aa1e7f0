-- Yearly rainfall and soil quality per district.
WITH readings AS (
    SELECT *, year(observed_month)::INT AS observed_year FROM current_readings
), rainfall AS (
    SELECT district_id, observed_year, count(monthly)::INT AS months_covered, sum(monthly) AS rainfall_mm
    FROM (SELECT district_id, observed_year, observed_month, avg(rain) AS monthly FROM readings GROUP BY ALL)
    GROUP BY ALL
)
SELECT district_id, observed_year, count(DISTINCT station_id) AS stations, months_covered, rainfall_mm,
    avg(soil) AS soil_quality
FROM readings
JOIN rainfall USING (district_id, observed_year)
GROUP BY ALL
