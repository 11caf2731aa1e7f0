-- Each farmer's raw score, percentile and credit score.
SELECT farmer_id, district_id, raw_score, percentile, synthetic_agri_cibil
FROM gold_farms
