-- Each farm's score on its district's last measured rainfall and soil, beside its ordinary one.
SELECT farmer_id, rescored.district_id, rescored.measures['rainfall_mm'] AS rainfall_mm,
    rescored.measures['soil_quality'] AS soil_quality, synthetic_agri_cibil AS long_run_score, score AS measured_score,
    score - synthetic_agri_cibil AS score_shift
FROM rescored_farms AS rescored
JOIN gold_farms USING (farmer_id)
WHERE change = 'weather'
