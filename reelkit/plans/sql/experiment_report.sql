WITH runs AS (SELECT DISTINCT ON (experiment_id, run) * FROM run_summaries ORDER BY experiment_id, run)
SELECT experiment_id, count(*) AS runs, avg(test_acc) AS mean_test_acc, avg(test_recall) AS mean_test_recall, avg(test_precision) AS mean_test_precision,
  avg(validation_acc[best_model_index + 1]) AS mean_validation_acc, avg(validation_recall[best_model_index + 1]) AS mean_validation_recall,
  avg(validation_precision[best_model_index + 1]) AS mean_validation_precision, avg(train_acc[best_model_index + 1]) AS mean_train_acc,
  avg(train_recall[best_model_index + 1]) AS mean_train_recall, avg(train_precision[best_model_index + 1]) AS mean_train_precision
FROM runs GROUP BY experiment_id
