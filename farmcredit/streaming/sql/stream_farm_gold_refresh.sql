-- Gold as it stands once all reports have arrived.
SELECT farmer_id, report_id, filled_count, raw_score, synthetic_agri_cibil
FROM gold_farms
