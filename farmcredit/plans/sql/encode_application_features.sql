-- Each application's model features.
WITH encoded AS (
    SELECT DISTINCT application_id,
        if(education = 'Graduate', 1, 0)::DOUBLE AS education,
        if(self_employed = 'Self Employed', 1, 0)::DOUBLE AS self_employed,
        COLUMNS('no_of_dependents|income_annum|loan_amount|loan_term|cibil_score|_value$')::DOUBLE
    FROM loan_applications
)
SELECT *, list_count([*COLUMNS(* EXCLUDE (application_id))]) = 11 AS is_complete
FROM encoded
