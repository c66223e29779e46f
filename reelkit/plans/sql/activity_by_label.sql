WITH means AS (
  SELECT movie_id, avg(rating) AS mean_rating, count(*) AS n FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) GROUP BY movie_id
), thr AS (SELECT avg(mean_rating) AS threshold FROM means),
cat AS (SELECT DISTINCT ON (movie_id) movie_id, title, genres FROM movies WHERE movie_id IS NOT NULL ORDER BY movie_id),
labelled AS (
  SELECT c.movie_id, c.title, c.genres, m.mean_rating,
         CASE WHEN m.mean_rating > t.threshold THEN 1 ELSE 0 END AS label, t.threshold
  FROM cat c JOIN means m USING (movie_id) CROSS JOIN thr t
), events AS (
  SELECT movie_id, ts FROM ratings WHERE movie_id IS NOT NULL AND ts IS NOT NULL
  UNION ALL
  SELECT movie_id, ts FROM tags WHERE movie_id IS NOT NULL AND ts IS NOT NULL
), daily AS (
  SELECT movie_id, CAST(floor(ts / 86400) AS BIGINT) AS d, count(*) AS c FROM events GROUP BY movie_id, d
), stats AS (
  SELECT movie_id, count(*) AS active_days, max(c) AS max_day_interacts, avg(c) AS mean_day_interacts,
         coalesce(var_samp(c), 0) AS var_day_interacts, sum(c) AS total_interacts
  FROM daily GROUP BY movie_id
)
SELECT label, CAST(count(*) AS BIGINT) AS movies, avg(coalesce(total_interacts, 0)) AS mean_total_interacts,
       avg(coalesce(max_day_interacts, 0)) AS mean_max_day_interacts, avg(coalesce(mean_day_interacts, 0)) AS mean_mean_day_interacts,
       avg(coalesce(var_day_interacts, 0)) AS mean_var_day_interacts
FROM labelled LEFT JOIN stats USING (movie_id) GROUP BY label
