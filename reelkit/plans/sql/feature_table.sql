WITH means AS (
  SELECT movie_id, avg(rating) AS mean_rating, count(*) AS n FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) GROUP BY movie_id
), thr AS (SELECT avg(mean_rating) AS threshold FROM means),
cat AS (SELECT DISTINCT ON (movie_id) movie_id, title, genres FROM movies WHERE movie_id IS NOT NULL ORDER BY movie_id),
labelled AS (
  SELECT c.movie_id, c.title, c.genres, m.mean_rating,
         CASE WHEN m.mean_rating > t.threshold THEN 1 ELSE 0 END AS label, t.threshold
  FROM cat c JOIN means m USING (movie_id) CROSS JOIN thr t
),
gtok AS (SELECT movie_id, unnest(regexp_extract_all(lower(CASE WHEN genres IS NULL OR genres IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '#N/A', '#NA', '<NA>', 'None') THEN 'nan' ELSE upper(replace(replace(replace(genres, ' ', '_'), '-', '_'), 'ß', 'ss')) END), '[\pL\pN_]{2,}')) AS token FROM labelled),
gcount AS (SELECT movie_id, token, count(*) AS n FROM gtok GROUP BY movie_id, token),
events AS (
  SELECT movie_id, ts FROM ratings WHERE movie_id IS NOT NULL AND ts IS NOT NULL
  UNION ALL SELECT movie_id, ts FROM tags WHERE movie_id IS NOT NULL AND ts IS NOT NULL
),
daily AS (
  SELECT movie_id, CAST(floor(ts / 86400) AS BIGINT) AS d, count(*) AS c FROM events GROUP BY movie_id, d
), stats AS (
  SELECT movie_id, count(*) AS active_days, max(c) AS max_day_interacts, avg(c) AS mean_day_interacts,
         coalesce(var_samp(c), 0) AS var_day_interacts, sum(c) AS total_interacts
  FROM daily GROUP BY movie_id
),
entries AS (SELECT movie_id, 'genre_' || token AS name, CAST(n AS DOUBLE) AS value FROM gcount),
fmap AS (SELECT movie_id, map_from_entries(list((name, value))) AS features FROM entries GROUP BY movie_id)
SELECT l.movie_id, l.title, CASE WHEN l.genres IS NULL OR l.genres IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '#N/A', '#NA', '<NA>', 'None') THEN 'nan' ELSE upper(replace(replace(replace(l.genres, ' ', '_'), '-', '_'), 'ß', 'ss')) END AS genres, l.mean_rating, l.label, CAST(coalesce(s.max_day_interacts, 0) AS BIGINT) AS max_day_interacts, coalesce(s.mean_day_interacts, 0) AS mean_day_interacts, coalesce(s.var_day_interacts, 0) AS var_day_interacts, CAST(coalesce(s.total_interacts, 0) AS BIGINT) AS total_interacts, coalesce(f.features, MAP {}::MAP(VARCHAR, DOUBLE)) AS features
FROM labelled l  LEFT JOIN stats s ON s.movie_id = l.movie_id LEFT JOIN fmap f ON f.movie_id = l.movie_id
