-- Each application's decision and key figures.
SELECT application_id, applicant_id, p_approved, loan_status, confidence, tier, loan_to_income, total_assets
FROM assessed_applications
