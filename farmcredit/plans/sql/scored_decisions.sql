-- Each valid, labelled past decision with its probability under both approval forests.
SELECT form_id AS decision_id, applicant_id, approved, loan_amount, model_name, p_approved
FROM checked_forms
JOIN approval_probabilities USING (origin, form_id)
WHERE origin = 'decision' AND approved IN (0, 1)
