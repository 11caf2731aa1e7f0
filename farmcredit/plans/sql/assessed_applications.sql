-- Every loan application with its form, decision and reasons.
SELECT form_id AS application_id, *
FROM assessed_forms
WHERE origin = 'application'
