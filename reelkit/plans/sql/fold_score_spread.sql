WITH runs AS (SELECT DISTINCT ON (experiment_id, run) * FROM run_summaries ORDER BY experiment_id, run)
SELECT experiment_id, count(*) AS runs, avg(list_max(validation_acc) - list_min(validation_acc)) AS mean_fold_spread,
       avg(validation_acc[best_model_index + 1] - test_acc) AS mean_selection_optimism
FROM runs GROUP BY experiment_id
