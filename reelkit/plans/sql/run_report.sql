WITH runs AS (SELECT DISTINCT ON (experiment_id, run) * FROM run_summaries ORDER BY experiment_id, run)
SELECT experiment_id, run, test_acc, test_recall, test_precision,
  validation_acc[best_model_index + 1] AS validation_acc, validation_recall[best_model_index + 1] AS validation_recall, validation_precision[best_model_index + 1] AS validation_precision,
  train_acc[best_model_index + 1] AS train_acc, train_recall[best_model_index + 1] AS train_recall, train_precision[best_model_index + 1] AS train_precision
FROM runs
