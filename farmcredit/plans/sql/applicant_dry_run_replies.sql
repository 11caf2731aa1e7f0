-- What a dry run of the applicant advice gets back.
SELECT application_id, loan_status,
    if(application_id % 7 = 0, NULL, application_id || '|0.7|400') AS reply,
    if(reply IS NULL, 'rules', 'generator') AS advice_source
FROM assessed_applications
WHERE loan_status != 'Error'
