-- The exact figures that the monthly applicant profile estimates, and all ratios of each month.
WITH valid AS (
    SELECT date_trunc('month', submitted_at)::DATE AS submit_month, applicant_id, loan_to_income
    FROM checked_forms
    WHERE origin = 'application' AND violations = ''
)
SELECT submit_month, count(*) AS applications, count(DISTINCT applicant_id) AS applicants,
    (SELECT count(DISTINCT applicant_id) FROM valid AS earlier WHERE earlier.submit_month <= valid.submit_month)
        AS applicants_to_date,
    list(loan_to_income) AS ratios
FROM valid
GROUP BY submit_month
