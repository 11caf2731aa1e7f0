-- Each current farm's score and probability of default.
SELECT farmer_id, district_id, score AS synthetic_agri_cibil, default_probability
FROM rated_farms
WHERE change = 'drought' AND change_no = 0
