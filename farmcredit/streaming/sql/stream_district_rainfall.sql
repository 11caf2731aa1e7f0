-- The readings that count, totalled by district and month.
SELECT district_id, observed_month, count(*) AS stations, count(rain) AS usable_stations,
    avg(rain) AS mean_rainfall_mm, max(rain) AS max_rainfall_mm
FROM current_readings
GROUP BY ALL
