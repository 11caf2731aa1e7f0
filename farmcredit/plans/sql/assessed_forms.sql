-- Every form with the decision of the forest in service and the rules' comments on it.
WITH decided AS (
    SELECT form.*, p_approved, coalesce(tier, 'error') AS tier,
        CASE WHEN p_approved > 0.5 THEN 'Approved' WHEN p_approved <= 0.5 THEN 'Rejected' ELSE 'Error' END
            AS loan_status,
        coalesce(greatest(p_approved, 1 - p_approved), 0) AS confidence,
        list_filter([
            if(cibil_score < 650, ['low_score', 'raise_score'], NULL),
            if(loan_to_income > 3, ['high_ratio', 'borrow_less_or_earn_more'], NULL),
            if(income_annum < 2000000, ['low_income', 'smaller_loan'], NULL)
        ], lambda rule: rule IS NOT NULL) AS fired
    FROM checked_forms AS form
    LEFT JOIN (SELECT * FROM approval_probabilities WHERE model_name = 'approval') USING (origin, form_id)
), commented AS (
    SELECT *,
        CASE WHEN tier != 'rejected' THEN NULL
             WHEN len(fired) > 0 THEN fired
             ELSE [['multiple_factors', 'strengthen_finances,add_cosigner,smaller_loan']] END AS rules
    FROM decided
)
SELECT * EXCLUDE (fired, rules),
    CASE WHEN tier = 'strong' THEN if(cibil_score > 750, 'excellent', 'good') END AS score_band,
    array_to_string([rule[1] FOR rule IN rules], ',') AS reasons,
    array_to_string([rule[2] FOR rule IN rules], ',') AS recommendations
FROM commented
