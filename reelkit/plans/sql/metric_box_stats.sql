WITH runs AS (SELECT DISTINCT ON (experiment_id, run) * FROM run_summaries ORDER BY experiment_id, run),
vals AS (
  SELECT experiment_id, 'test_acc' AS metric, test_acc AS value FROM runs WHERE test_acc IS NOT NULL
  UNION ALL SELECT experiment_id, 'test_recall', test_recall FROM runs WHERE test_recall IS NOT NULL
  UNION ALL SELECT experiment_id, 'test_precision', test_precision FROM runs WHERE test_precision IS NOT NULL
), q AS (
  SELECT experiment_id, metric, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3 FROM vals GROUP BY experiment_id, metric
)
SELECT q.experiment_id, q.metric, q.n, q.q1, q.median, q.q3,
  min(CASE WHEN v.value >= q.q1 - 1.5 * (q.q3 - q.q1) THEN v.value END) AS lower_whisker,
  max(CASE WHEN v.value <= q.q3 + 1.5 * (q.q3 - q.q1) THEN v.value END) AS upper_whisker,
  count_if(v.value < q.q1 - 1.5 * (q.q3 - q.q1) OR v.value > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN vals v USING (experiment_id, metric) GROUP BY ALL
