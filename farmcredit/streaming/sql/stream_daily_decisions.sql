-- Totals per day of submission and tier.
SELECT submitted_at::DATE AS submit_day, tier, count(*) AS applications,
    count(*) FILTER (epoch_us(received_at) - epoch_us(submitted_at) > 86400e6) AS late_applications,
    (sum(loan_amount) FILTER (tier != 'error'))::BIGINT AS total_amount,
    avg(confidence) FILTER (tier != 'error') AS mean_confidence
FROM assessed_applications
GROUP BY ALL
