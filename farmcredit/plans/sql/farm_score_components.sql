-- What each measure adds to each farm's raw score, and what it could still add.
SELECT farmer_id, measure_name, measure_value, given IS NULL AS was_filled, scaled, weight * scaled AS contribution,
    weight * (1 - scaled) AS headroom
FROM farm_measures
WHERE kind = 'current'
