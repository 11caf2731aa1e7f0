-- R-squared and the two ranking powers per cohort, the latter from the defaulted loans' mean rank.
WITH cohorts AS (
    SELECT *, unnest([coalesce(year(issued_on)::VARCHAR, 'unknown'), 'all']) AS cohort FROM rated_loans
), ranked AS (
    SELECT *, (rank() OVER by_probability + count(*) OVER by_probability) / 2 AS probability_rank,
        (rank() OVER by_score + count(*) OVER by_score) / 2 AS score_rank
    FROM cohorts
    WINDOW by_probability AS (PARTITION BY cohort ORDER BY probability),
        by_score AS (PARTITION BY cohort ORDER BY score DESC)
)
SELECT cohort, count(*) AS loans, sum(defaulted)::BIGINT AS defaults,
    1 - avg(pow(defaulted - probability, 2)) / nullif(var_pop(defaulted), 0) AS r2,
    (avg(probability_rank) FILTER (defaulted = 1) - (defaults + 1) / 2) / nullif(loans - defaults, 0) AS auc,
    (avg(score_rank) FILTER (defaulted = 1) - (defaults + 1) / 2) / nullif(loans - defaults, 0) AS score_auc
FROM ranked
GROUP BY cohort
