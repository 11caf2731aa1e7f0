-- Each applicant's latest assessment, compared with the latest among those received before July 2025.
SELECT applicant_id, application_id, submitted_at, loan_status, confidence, tier,
    CASE WHEN received_at < '2025-07-01' THEN 'kept'
         WHEN min(received_at) OVER (PARTITION BY applicant_id) < '2025-07-01' THEN 'updated'
         ELSE 'inserted' END AS change_kind
FROM assessed_applications
WHERE applicant_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY applicant_id ORDER BY submitted_at DESC, application_id DESC) = 1
