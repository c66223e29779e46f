WITH runs AS (SELECT DISTINCT ON (experiment_id, run) * FROM run_summaries ORDER BY experiment_id, run)
SELECT experiment_id, run, 'train' AS stage, train_acc[best_model_index + 1] AS accuracy FROM runs
UNION ALL SELECT experiment_id, run, 'validation', validation_acc[best_model_index + 1] FROM runs
UNION ALL SELECT experiment_id, run, 'test', test_acc FROM runs
