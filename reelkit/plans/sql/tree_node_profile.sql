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
v AS (
  SELECT l.movie_id, l.label, coalesce(g.n, 0) AS drama, coalesce(s.total_interacts, 0) AS total
  FROM labelled l LEFT JOIN gcount g ON g.movie_id = l.movie_id AND g.token = 'drama' LEFT JOIN stats s ON s.movie_id = l.movie_id
), paths AS (
  SELECT 0 AS node_id, label FROM v
  UNION ALL SELECT CASE WHEN drama <= 0.5 THEN 1 ELSE 2 END, label FROM v
  UNION ALL SELECT CASE WHEN total <= 100.5 THEN 3 ELSE 4 END, label FROM v WHERE drama <= 0.5
), nodes AS (SELECT * FROM (VALUES (0, 0, false), (1, 1, false), (2, 1, true), (3, 2, true), (4, 2, true)) t(node_id, depth, is_leaf)),
c AS (SELECT node_id, count(*) AS rows, count_if(label = 1) AS positives FROM paths GROUP BY node_id)
SELECT n.node_id, n.depth, n.is_leaf, CAST(coalesce(rows, 0) AS BIGINT) AS rows, CAST(coalesce(positives, 0) AS BIGINT) AS positives,
  CAST(coalesce(rows, 0) - coalesce(positives, 0) AS BIGINT) AS negatives,
  CASE WHEN coalesce(rows, 0) = 0 THEN 0.0 ELSE 1 - (positives / rows) ^ 2 - ((rows - positives) / rows) ^ 2 END AS gini,
  CASE WHEN coalesce(positives, 0) > coalesce(rows, 0) - coalesce(positives, 0) THEN 1 ELSE 0 END AS prediction
FROM nodes n LEFT JOIN c USING (node_id)
