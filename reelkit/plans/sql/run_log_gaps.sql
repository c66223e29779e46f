WITH req AS (
  SELECT experiment_id, max(CAST(list_filter(params, lambda x: x.name = 'runs')[1].value AS INTEGER)) AS requested_runs FROM run_summaries GROUP BY experiment_id
), wanted AS (SELECT experiment_id, requested_runs, unnest(range(requested_runs)) AS missing_run FROM req)
SELECT experiment_id, CAST(missing_run AS INTEGER) AS missing_run, CAST(requested_runs AS INTEGER) AS requested_runs
FROM wanted WHERE (experiment_id, missing_run) NOT IN (SELECT (experiment_id, run) FROM run_summaries)
