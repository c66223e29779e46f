WITH runs AS (SELECT DISTINCT ON (experiment_id, run) * FROM run_summaries ORDER BY experiment_id, run),
rc AS (SELECT experiment_id, count(*) AS r FROM runs GROUP BY experiment_id),
e AS (SELECT experiment_id, run, unnest(feature_importance) AS fi FROM runs)
SELECT e.experiment_id, fi.name AS feature, count(DISTINCT run) AS runs_used, sum(fi.value) / any_value(rc.r) AS mean_importance,
  max(fi.value) AS max_importance
FROM e JOIN rc USING (experiment_id) GROUP BY e.experiment_id, fi.name
