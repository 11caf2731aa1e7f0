-- Changed farms and single reports, scored against the frozen current farms. The kinds of change
-- are an action, a drought, the measured weather, and one measure set to a point of its range.
WITH measures AS (
    SELECT * FROM farm_measures WHERE kind = 'current'
), scales AS (
    SELECT DISTINCT measure_name, weight, fill_value, minimum, maximum FROM measures
), weather AS (
    SELECT district_id, arg_max(rainfall_mm, observed_year) FILTER (months_covered = 12) AS rain,
        arg_max(soil_quality, observed_year) AS soil
    FROM district_conditions_from_readings
    GROUP BY district_id
), changed AS (
    SELECT 'report' AS change, 0 AS change_no, record_no, measure_name, coalesce(given, scales.fill_value) AS value
    FROM farm_measures JOIN scales USING (measure_name)
    WHERE kind = 'report'
    UNION ALL
    SELECT 'action', action_id, record_no, measures.measure_name,
        measure_value + if(farm_actions.measure_name = measures.measure_name, amount, 0)
    FROM measures, farm_actions
    UNION ALL
    SELECT 'drought', cut, record_no, measure_name,
        measure_value * if(measure_name IN ('rainfall_mm', 'crop_yield_kg_ha'), (100 - cut) / 100, 1)
    FROM measures, (VALUES (0), (25), (50)) AS cuts (cut)
    UNION ALL
    SELECT 'weather', 0, record_no, measure_name,
        coalesce(CASE measure_name WHEN 'rainfall_mm' THEN rain WHEN 'soil_quality' THEN soil END, measure_value)
    FROM measures JOIN farm_records USING (record_no) LEFT JOIN weather USING (district_id)
    UNION ALL
    SELECT moved.measure_name, grid_no, record_no, measures.measure_name,
        if(moved.measure_name = measures.measure_name,
            moved.minimum + grid_no * (moved.maximum - moved.minimum) / 4, measure_value)
    FROM measures, scales AS moved, range(5) AS grid (grid_no)
), weighed AS (
    SELECT change, change_no, record_no, map_from_entries(list((measure_name, value))) AS measures,
        round(sum(
            weight * if(minimum = maximum, 0.5, least(greatest((value - minimum) / (maximum - minimum), 0), 1))
            ORDER BY weight DESC
        ), 9) AS raw_score
    FROM changed
    JOIN scales USING (measure_name)
    GROUP BY change, change_no, record_no
)
SELECT row_number() OVER () AS case_no, change, change_no, farmer_id, report_id, district_id, measures, percentile,
    score
FROM weighed
ASOF JOIN frozen_scores ON raw_score >= from_raw_score
JOIN farm_records USING (record_no)
