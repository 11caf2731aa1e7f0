-- Each application's ratio and total assets, with their display text.
SELECT form_id AS application_id, loan_to_income, total_assets,
    printf('%.2fx', loan_to_income) AS ratio_text,
    '₹' || format('{:,}', income_annum) AS income_text,
    '₹' || format('{:,}', loan_amount) AS loan_text,
    '₹' || format('{:,}', total_assets) AS assets_text
FROM checked_forms
WHERE origin = 'application'
