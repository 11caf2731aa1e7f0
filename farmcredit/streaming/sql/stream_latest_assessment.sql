-- Each applicant's last submitted application with its assessment.
SELECT applicant_id, application_id, submitted_at, loan_status, confidence, tier, total_assets, reasons
FROM assessed_applications
WHERE applicant_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY applicant_id ORDER BY submitted_at DESC, application_id DESC) = 1
