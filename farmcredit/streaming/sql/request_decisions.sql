-- The response to each distinct request, without its wording.
SELECT request_id, request.applicant_id, violations, loan_status, confidence, tier, reasons
FROM (SELECT DISTINCT request_id, applicant_id FROM application_requests) AS request
JOIN assessed_forms ON origin = 'request' AND form_id = request_id
