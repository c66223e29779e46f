WITH runs AS (SELECT DISTINCT ON (experiment_id, run) * FROM run_summaries ORDER BY experiment_id, run),
s AS (
  SELECT experiment_id, list_filter(params, lambda x: x.name = 'with_tags')[1].value AS with_tags, list_filter(params, lambda x: x.name = 'hash_tags')[1].value AS hash_tags, list_filter(params, lambda x: x.name = 'kbeans')[1].value AS kbeans,
         list_filter(params, lambda x: x.name = 'tag_nums')[1].value AS tag_nums, list_filter(params, lambda x: x.name = 'depth')[1].value AS depth, list_filter(params, lambda x: x.name = 'min_leaf_samples')[1].value AS min_leaf_samples,
         test_acc, test_recall, test_precision FROM runs
)
SELECT with_tags, hash_tags, kbeans, tag_nums, depth, min_leaf_samples, count(DISTINCT experiment_id) AS experiments, count(*) AS runs,
  avg(test_acc) AS mean_test_acc, avg(test_recall) AS mean_test_recall, avg(test_precision) AS mean_test_precision
FROM s GROUP BY ALL
