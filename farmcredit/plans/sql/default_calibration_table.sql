-- Predicted and observed default rates by decile of predicted risk.
SELECT decile, count(*) AS loans, sum(defaulted)::BIGINT AS defaults, min(probability) AS min_probability,
    max(probability) AS max_probability, avg(probability) AS mean_probability, avg(defaulted) AS default_rate
FROM (SELECT *, (1 + 10 * (rank() OVER (ORDER BY probability) - 1) // count(*) OVER ())::INT AS decile FROM rated_loans)
GROUP BY decile
