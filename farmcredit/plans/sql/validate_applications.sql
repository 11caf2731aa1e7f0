-- Each application's failing fields.
SELECT form_id AS application_id, violations = '' AS is_valid, violations
FROM checked_forms
WHERE origin = 'application'
