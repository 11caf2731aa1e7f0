-- Every distinct form, wherever it comes from, with its violations and its features by name.
WITH forms AS (
    SELECT DISTINCT 'application' AS origin, application_id AS form_id, * EXCLUDE (application_id, remarks)
    FROM loan_applications
    UNION ALL BY NAME
    SELECT DISTINCT 'decision' AS origin, decision_id AS form_id, * EXCLUDE (decision_id)
    FROM past_decisions
    UNION ALL BY NAME
    SELECT 'request' AS origin, request_id AS form_id, * EXCLUDE (request_id)
    FROM parse_application_requests
    UNION ALL BY NAME
    SELECT DISTINCT 'thin_file' AS origin, application_id AS form_id, synthetic_agri_cibil AS cibil_score,
        application.* EXCLUDE (application_id, cibil_score, remarks)
    FROM loan_applications AS application
    LEFT JOIN build_farm_gold ON farmer_id = applicant_id
    WHERE (application.cibil_score BETWEEN 300 AND 900) IS NOT TRUE
)
SELECT *,
    if(is_malformed, 'payload', concat_ws(',',
        if(education IN ('Graduate', 'Not Graduate'), NULL, 'education'),
        if(self_employed IN ('Salaried', 'Self Employed'), NULL, 'self_employed'),
        if(no_of_dependents BETWEEN 0 AND 10, NULL, 'no_of_dependents'),
        if(income_annum BETWEEN 100000 AND 100000000, NULL, 'income_annum'),
        if(loan_amount BETWEEN 100000 AND 100000000, NULL, 'loan_amount'),
        if(loan_term IN (6, 12, 24, 36, 60, 84, 120, 180, 240, 360), NULL, 'loan_term'),
        if(cibil_score BETWEEN 300 AND 900, NULL, 'cibil_score'),
        if(residential_assets_value BETWEEN 0 AND 100000000, NULL, 'residential_assets_value'),
        if(commercial_assets_value BETWEEN 0 AND 100000000, NULL, 'commercial_assets_value'),
        if(luxury_assets_value BETWEEN 0 AND 50000000, NULL, 'luxury_assets_value'),
        if(bank_asset_value BETWEEN 0 AND 50000000, NULL, 'bank_asset_value')
    )) AS violations,
    MAP {
        'education': if(education = 'Graduate', 1, 0),
        'self_employed': if(self_employed = 'Self Employed', 1, 0),
        'no_of_dependents': no_of_dependents,
        'income_annum': income_annum,
        'loan_amount': loan_amount,
        'loan_term': loan_term,
        'cibil_score': cibil_score,
        'residential_assets_value': residential_assets_value,
        'commercial_assets_value': commercial_assets_value,
        'luxury_assets_value': luxury_assets_value,
        'bank_asset_value': bank_asset_value
    } AS features,
    CASE WHEN income_annum <= 0 THEN 999 ELSE loan_amount / income_annum END AS loan_to_income,
    try_cast(
        residential_assets_value::HUGEINT + commercial_assets_value + luxury_assets_value + bank_asset_value AS BIGINT
    ) AS total_assets
FROM forms
