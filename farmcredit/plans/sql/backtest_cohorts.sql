-- The numbers of loans that a backtest trains and tests on in each year.
SELECT year(issued_on)::INT AS test_year,
    (sum(count(*)) OVER (ORDER BY test_year) - count(*))::BIGINT AS train_rows,
    count(*) AS test_rows, sum(defaulted)::BIGINT AS test_defaults
FROM score_at_loan_issue
JOIN (SELECT DISTINCT loan_id, defaulted FROM loan_history) USING (loan_id)
WHERE report_id IS NOT NULL AND defaulted IN (0, 1)
GROUP BY test_year
QUALIFY train_rows > 0
