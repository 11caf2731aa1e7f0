-- Each experiment's finished run with the highest R-squared.
WITH best AS (
    SELECT *, count(*) OVER (PARTITION BY experiment_id) AS eligible
    FROM log_experiment_runs
    WHERE run_state = 'FINISHED' AND r2 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY r2 DESC, run_id) = 1
)
SELECT experiment_id, runs, coalesce(eligible, 0) AS eligible_runs, run_id AS best_run_id, model_family, r2, model_path
FROM (SELECT experiment_id, count(*) AS runs FROM log_experiment_runs GROUP BY experiment_id)
LEFT JOIN best USING (experiment_id)
