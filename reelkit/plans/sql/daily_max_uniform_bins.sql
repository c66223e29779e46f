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
),
lohi AS (SELECT min(max_day_interacts) AS lo1, max(max_day_interacts) AS hi1, min(mean_day_interacts) AS lo2,
                max(mean_day_interacts) AS hi2, min(var_day_interacts) AS lo3, max(var_day_interacts) AS hi3 FROM stats)
SELECT movie_id, CAST(CASE WHEN hi1 = lo1 THEN 0 ELSE (CASE WHEN lo1 + 1 * (hi1 - lo1) / 3 <= max_day_interacts THEN 1 ELSE 0 END) + (CASE WHEN lo1 + 2 * (hi1 - lo1) / 3 <= max_day_interacts THEN 1 ELSE 0 END) END AS INTEGER) AS max_bin, CAST(CASE WHEN hi2 = lo2 THEN 0 ELSE (CASE WHEN lo2 + 1 * (hi2 - lo2) / 3 <= mean_day_interacts THEN 1 ELSE 0 END) + (CASE WHEN lo2 + 2 * (hi2 - lo2) / 3 <= mean_day_interacts THEN 1 ELSE 0 END) END AS INTEGER) AS mean_bin,
       CAST(CASE WHEN hi3 = lo3 THEN 0 ELSE (CASE WHEN lo3 + 1 * (hi3 - lo3) / 3 <= var_day_interacts THEN 1 ELSE 0 END) + (CASE WHEN lo3 + 2 * (hi3 - lo3) / 3 <= var_day_interacts THEN 1 ELSE 0 END) END AS INTEGER) AS var_bin
FROM stats, lohi
