-- Each rejection and the same applicant's next valid application.
SELECT application_id, applicant_id,
    lead(application_id) OVER attempts AS next_application_id,
    lead(loan_status) OVER attempts AS next_status,
    ((lead(submitted_at) OVER attempts)::DATE - submitted_at::DATE)::INT AS days_between,
    lead(loan_amount) OVER attempts - loan_amount AS amount_change,
    lead(cibil_score) OVER attempts - cibil_score AS score_change
FROM assessed_applications
WHERE applicant_id IS NOT NULL AND loan_status != 'Error'
WINDOW attempts AS (PARTITION BY applicant_id ORDER BY submitted_at, application_id)
QUALIFY loan_status = 'Rejected'
