WITH means AS (
  SELECT movie_id, avg(rating) AS mean_rating, count(*) AS n FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) GROUP BY movie_id
), thr AS (SELECT avg(mean_rating) AS threshold FROM means),
cat AS (SELECT DISTINCT ON (movie_id) movie_id, title, genres FROM movies WHERE movie_id IS NOT NULL ORDER BY movie_id),
labelled AS (
  SELECT c.movie_id, c.title, c.genres, m.mean_rating,
         CASE WHEN m.mean_rating > t.threshold THEN 1 ELSE 0 END AS label, t.threshold
  FROM cat c JOIN means m USING (movie_id) CROSS JOIN thr t
), gtok AS (SELECT movie_id, unnest(regexp_extract_all(lower(CASE WHEN genres IS NULL OR genres IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '#N/A', '#NA', '<NA>', 'None') THEN 'nan' ELSE upper(replace(replace(replace(genres, ' ', '_'), '-', '_'), 'ß', 'ss')) END), '[\pL\pN_]{2,}')) AS token FROM labelled),
gcount AS (SELECT movie_id, token, count(*) AS n FROM gtok GROUP BY movie_id, token), events AS (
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
vocab AS (SELECT DISTINCT token FROM gcount),
names AS (
  SELECT 'genre_' || token AS feature, CAST(row_number() OVER (ORDER BY token) - 1 AS INTEGER) AS feature_index FROM vocab
), nv AS (SELECT count(*) AS v FROM vocab),
vals AS (
  SELECT movie_id, 'genre_' || token AS feature, CAST(n AS DOUBLE) AS value FROM gcount
  UNION ALL SELECT movie_id, 'max_day_interacts', CAST(max_day_interacts AS DOUBLE) FROM stats
  UNION ALL SELECT movie_id, 'mean_day_interacts', mean_day_interacts FROM stats
  UNION ALL SELECT movie_id, 'var_day_interacts', var_day_interacts FROM stats
  UNION ALL SELECT movie_id, 'total_interacts', CAST(total_interacts AS DOUBLE) FROM stats
), allnames AS (
  SELECT feature, feature_index FROM names
  UNION ALL SELECT 'max_day_interacts', CAST(v AS INTEGER) FROM nv
  UNION ALL SELECT 'mean_day_interacts', CAST(v + 1 AS INTEGER) FROM nv
  UNION ALL SELECT 'var_day_interacts', CAST(v + 2 AS INTEGER) FROM nv
  UNION ALL SELECT 'total_interacts', CAST(v + 3 AS INTEGER) FROM nv
)
SELECT l.movie_id, a.feature_index, a.feature, least(greatest(v.value, -1e11), 1e11) AS value, l.label
FROM labelled l JOIN vals v ON v.movie_id = l.movie_id JOIN allnames a ON a.feature = v.feature
WHERE v.value <> 0
