WITH events AS (
  SELECT movie_id, ts FROM ratings WHERE movie_id IS NOT NULL AND ts IS NOT NULL
  UNION ALL
  SELECT movie_id, ts FROM tags WHERE movie_id IS NOT NULL AND ts IS NOT NULL
), totals AS (SELECT movie_id, count(*) AS total_interacts FROM events GROUP BY movie_id),
raw_edges AS (
  SELECT list_transform(quantile_cont(total_interacts, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]), lambda e: round(e, 9)) AS e FROM totals
), edges AS (
  SELECT list_filter(e, lambda x, i: i = 1 OR x - e[i - 1] > 1e-8) AS edges FROM raw_edges
)
SELECT movie_id, total_interacts, CAST(len(list_filter(edges, lambda x, i: i > 1 AND i < len(edges) AND x <= total_interacts)) AS INTEGER) AS bin, edges FROM totals, edges
