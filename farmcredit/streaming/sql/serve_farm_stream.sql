-- Every single report, scored and rated against the current farms.
SELECT report_id, farmer_id, percentile, score AS synthetic_agri_cibil, default_probability
FROM rated_farms
WHERE change = 'report'
