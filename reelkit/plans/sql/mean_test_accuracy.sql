WITH runs AS (SELECT DISTINCT ON (experiment_id, run) * FROM run_summaries ORDER BY experiment_id, run)
SELECT experiment_id, count(*) AS runs, count(test_acc) AS tested_runs, avg(test_acc) AS mean_test_acc FROM runs GROUP BY experiment_id
