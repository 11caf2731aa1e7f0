-- The values that each assessed application's prompt quotes.
SELECT application_id, loan_status,
    format('{}|₹{:,}|₹{:,}|{} months|{}|{}|{}|₹{:,}|₹{:,}|₹{:,}|₹{:,}',
        cibil_score, income_annum, loan_amount, loan_term, education, if(self_employed = 'Self Employed', 'Yes', 'No'),
        no_of_dependents, residential_assets_value, commercial_assets_value, luxury_assets_value, bank_asset_value
    ) AS details
FROM assessed_applications
WHERE loan_status != 'Error'
