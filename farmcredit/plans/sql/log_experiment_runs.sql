-- Each run as its last log entry states it.
WITH latest AS (
    SELECT run_id, experiment_id, run_state, model_family, min(logged_at) OVER (PARTITION BY run_id) AS first_logged_at,
        [pair.val FOR pair IN params IF pair.name = 'max_depth'][-1] AS max_depth,
        [pair.val FOR pair IN params IF pair.name = 'num_trees'][-1] AS num_trees,
        [pair.val FOR pair IN metrics IF pair.name = 'r2'][-1] AS r2,
        [pair.val FOR pair IN metrics IF pair.name = 'accuracy'][-1] AS accuracy,
        [pair.val FOR pair IN metrics IF pair.name = 'f1'][-1] AS f1,
        model_path
    FROM experiment_runs
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY logged_at DESC) = 1
)
SELECT * REPLACE (
    if(isfinite(r2), r2, NULL) AS r2,
    if(isfinite(accuracy), accuracy, NULL) AS accuracy,
    if(isfinite(f1), f1, NULL) AS f1
)
FROM latest
