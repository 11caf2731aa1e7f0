-- Approval rates by education, employment and number of dependents.
WITH memberships AS (
    SELECT loan_status, unnest(['education', 'self_employed', 'no_of_dependents']) AS attribute,
        unnest([education, self_employed, no_of_dependents::VARCHAR]) AS group_value
    FROM assessed_applications
    WHERE loan_status != 'Error'
)
SELECT attribute, group_value, count(*) AS applications, count(*) FILTER (loan_status = 'Approved') AS approvals,
    approvals / applications AS approval_rate,
    approval_rate / nullif(max(approval_rate) OVER (PARTITION BY attribute), 0) AS rate_to_best
FROM memberships
GROUP BY attribute, group_value
