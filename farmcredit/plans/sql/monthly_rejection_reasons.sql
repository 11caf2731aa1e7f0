-- Rejections per month and reason.
WITH given AS (
    SELECT *, unnest(string_split(reasons, ',')) AS reason
    FROM (
        SELECT *, date_trunc('month', submitted_at)::DATE AS submit_month,
            count(*) OVER (PARTITION BY submit_month) AS in_month
        FROM assessed_applications
        WHERE tier = 'rejected'
    )
)
SELECT submit_month, reason, count(*) AS rejections, count(*) FILTER (reasons NOT LIKE '%,%') AS sole_reason,
    count(DISTINCT applicant_id) AS applicants, sum(loan_amount)::BIGINT AS total_amount,
    count(*) / any_value(in_month) AS share_of_month
FROM given
GROUP BY ALL
