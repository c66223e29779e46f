WITH events AS (
  SELECT movie_id, ts FROM ratings WHERE movie_id IS NOT NULL AND ts IS NOT NULL
  UNION ALL
  SELECT movie_id, ts FROM tags WHERE movie_id IS NOT NULL AND ts IS NOT NULL
), daily AS (
  SELECT movie_id, CAST(floor(ts / 86400) AS BIGINT) AS d, count(*) AS c FROM events GROUP BY movie_id, d
), stats AS (
  SELECT movie_id, count(*) AS active_days, max(c) AS max_day_interacts, avg(c) AS mean_day_interacts,
         coalesce(var_samp(c), 0) AS var_day_interacts, sum(c) AS total_interacts
  FROM daily GROUP BY movie_id
), raw_edges AS (
  SELECT list_transform(quantile_cont(total_interacts, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]), lambda e: round(e, 9)) AS e FROM stats
), edges AS (
  SELECT list_filter(e, lambda x, i: i = 1 OR x - e[i - 1] > 1e-8) AS edges FROM raw_edges
),
lohi AS (SELECT min(max_day_interacts) AS lo, max(max_day_interacts) AS hi FROM stats)
SELECT movie_id, CAST(CASE WHEN hi = lo THEN 0 ELSE (CASE WHEN lo + 1 * (hi - lo) / 3 <= max_day_interacts THEN 1 ELSE 0 END) + (CASE WHEN lo + 2 * (hi - lo) / 3 <= max_day_interacts THEN 1 ELSE 0 END) END AS INTEGER) AS max_bin, CAST(len(list_filter(edges, lambda x, i: i > 1 AND i < len(edges) AND x <= total_interacts)) AS INTEGER) AS total_bin
FROM stats, edges, lohi
