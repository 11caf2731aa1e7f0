-- The open loans and the part of them that is expected to default, per district.
SELECT district_id, count(*) AS open_loans, sum(principal)::BIGINT AS open_principal,
    count(*) FILTER (default_probability IS NULL) AS unscored_loans,
    coalesce(sum(principal) FILTER (default_probability IS NULL), 0)::BIGINT AS unscored_principal,
    coalesce(sum(default_probability), 0) AS expected_defaults,
    coalesce(sum(principal * default_probability), 0) AS principal_at_risk
FROM (SELECT DISTINCT * FROM loan_history WHERE defaulted IS NULL AND principal > 0)
LEFT JOIN farm_risks USING (farmer_id)
GROUP BY district_id
