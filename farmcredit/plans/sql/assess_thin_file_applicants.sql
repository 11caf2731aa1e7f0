-- Decisions on applications in which the farm score stands in for the bureau score.
SELECT form_id AS application_id, applicant_id, cibil_score AS farm_score, violations, loan_status, confidence, tier
FROM assessed_forms
WHERE origin = 'thin_file'
