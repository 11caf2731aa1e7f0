-- Farmers with and without any loan, per district.
WITH farms AS (
    SELECT district_id, synthetic_agri_cibil AS score,
        NOT EXISTS (SELECT 1 FROM loan_history AS loan WHERE loan.farmer_id = farm.farmer_id) AS thin
    FROM gold_farms AS farm
)
SELECT district_id, district_name, count(*) AS farms, count(*) FILTER (thin) AS thin_farms,
    count(*) FILTER (thin AND score >= 650) AS thin_eligible, avg(score) FILTER (thin) AS thin_mean_score,
    avg(score) FILTER (NOT thin) AS borrower_mean_score
FROM farms
LEFT JOIN district_conditions USING (district_id)
GROUP BY ALL
