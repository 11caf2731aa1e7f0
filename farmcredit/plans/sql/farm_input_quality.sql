-- The state of each reported measure's raw text, per month of arrival.
WITH entries AS (
    SELECT date_trunc('month', received_at)::DATE AS received_month,
        unnest(['farm_size_ha', 'fertilizer_kg', 'crop_yield_kg_ha']) AS measure_name,
        trim(unnest([farm_size_ha, fertilizer_kg, crop_yield_kg_ha]), ' ' || chr(9)) AS entry
    FROM (SELECT DISTINCT * FROM farm_reports)
), typed AS (
    SELECT *, CASE WHEN regexp_full_match(entry, '[0-9]{1,9}(\.[0-9]+)?') THEN entry::DOUBLE END AS value FROM entries
)
SELECT received_month, measure_name, count(*) AS reports, count(*) FILTER (entry IS NULL) AS null_count,
    count(*) FILTER (entry = '') AS blank_count, count(*) FILTER (entry != '' AND value IS NULL) AS unreadable_count,
    count(value) AS usable_count, min(value) AS min_value, max(value) AS max_value
FROM typed
GROUP BY ALL
