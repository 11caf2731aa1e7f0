-- Typed, unfilled farm records of four kinds: the current farms, the farms as known before 2025,
-- every single report, and the lines of uploaded files.
WITH records AS (
    SELECT 'current' AS kind, * FROM farm_reports
    WHERE farmer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY farmer_id ORDER BY reported_at DESC, report_id DESC) = 1
    UNION ALL
    SELECT 'before_2025', * FROM farm_reports
    WHERE farmer_id IS NOT NULL AND received_at < '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY farmer_id ORDER BY reported_at DESC, report_id DESC) = 1
    UNION ALL
    SELECT DISTINCT 'report', * FROM farm_reports
    UNION ALL BY NAME
    SELECT 'upload' AS kind, file_name, farm_size_ha, fertilizer_kg, crop_yield_kg_ha,
        try_cast(regexp_extract(COLUMNS('farmer_id|district_id'), '^[ \t]*([0-9]{1,18})[ \t]*$', 1) AS BIGINT)
    FROM ingest_csv_bronze
)
SELECT kind, row_number() OVER () AS record_no, file_name, farmer_id, report_id, district_id, reported_at, received_at,
    crop,
    try_cast(regexp_extract(
        COLUMNS('farm_size_ha|fertilizer_kg|crop_yield_kg_ha|rainfall_mm|soil_quality'),
        '^[ \t]*([0-9]{1,9}(\.[0-9]+)?)[ \t]*$', 1
    ) AS DOUBLE)
FROM records
LEFT JOIN district_conditions USING (district_id)
WHERE kind != 'upload' OR farmer_id IS NOT NULL
