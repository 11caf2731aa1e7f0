-- Each finished loan of a scored farm, with the farm's score and probability of default.
SELECT DISTINCT loan_id, issued_on, defaulted, synthetic_agri_cibil AS score, default_probability AS probability
FROM loan_history
JOIN farm_risks USING (farmer_id)
WHERE defaulted IN (0, 1)
