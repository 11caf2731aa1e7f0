-- Each loan with the last report that had been received before its issue day.
WITH known AS (
    SELECT loan_id, loan.farmer_id, issued_on, report_id, (issued_on - reported_at::DATE)::INT AS report_age_days
    FROM loan_history AS loan
    LEFT JOIN farm_reports AS report ON report.farmer_id = loan.farmer_id AND received_at < issued_on
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT known.*, score AS synthetic_agri_cibil, default_probability
FROM known
LEFT JOIN (SELECT * FROM rated_farms WHERE change = 'report') USING (report_id)
