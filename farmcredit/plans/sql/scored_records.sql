-- Farm records with filled measures, scored among the records of their kind.
WITH weighed AS (
    SELECT record_no, round(sum(weight * scaled ORDER BY weight DESC), 9) AS raw_score,
        (count(*) - count(given))::INT AS filled_count,
        map_from_entries(list((measure_name, measure_value))) AS measures
    FROM farm_measures
    WHERE kind != 'report'
    GROUP BY record_no
), ranked AS (
    SELECT *,
        (rank() OVER (PARTITION BY kind ORDER BY raw_score) - 1 + count(*) OVER (PARTITION BY kind, raw_score) / 2)
            / count(*) OVER (PARTITION BY kind) AS percentile
    FROM farm_records
    JOIN weighed USING (record_no)
)
SELECT ranked.* REPLACE (
        measures['farm_size_ha'] AS farm_size_ha,
        measures['fertilizer_kg'] AS fertilizer_kg,
        measures['crop_yield_kg_ha'] AS crop_yield_kg_ha,
        measures['rainfall_mm'] AS rainfall_mm,
        measures['soil_quality'] AS soil_quality
    ),
    score AS synthetic_agri_cibil
FROM ranked
ASOF JOIN score_cut_points ON percentile >= from_percentile
