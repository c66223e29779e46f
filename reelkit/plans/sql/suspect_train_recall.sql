WITH runs AS (SELECT DISTINCT ON (experiment_id, run) * FROM run_summaries ORDER BY experiment_id, run)
SELECT experiment_id, count(*) AS runs, count_if(coalesce(train_recall = validation_recall, false)) AS suspect_runs,
  count(*) = count_if(coalesce(train_recall = validation_recall, false)) AS all_suspect
FROM runs GROUP BY experiment_id
