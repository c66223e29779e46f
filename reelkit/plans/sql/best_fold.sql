WITH means AS (
  SELECT movie_id, avg(rating) AS mean_rating, count(*) AS n FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) GROUP BY movie_id
), thr AS (SELECT avg(mean_rating) AS threshold FROM means),
cat AS (SELECT DISTINCT ON (movie_id) movie_id, title, genres FROM movies WHERE movie_id IS NOT NULL ORDER BY movie_id),
labelled AS (
  SELECT c.movie_id, c.title, c.genres, m.mean_rating,
         CASE WHEN m.mean_rating > t.threshold THEN 1 ELSE 0 END AS label, t.threshold
  FROM cat c JOIN means m USING (movie_id) CROSS JOIN thr t
), rule AS (SELECT movie_id, label, CASE WHEN list_contains(regexp_extract_all(lower(CASE WHEN genres IS NULL OR genres IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '#N/A', '#NA', '<NA>', 'None') THEN 'nan' ELSE upper(replace(replace(replace(genres, ' ', '_'), '-', '_'), 'ß', 'ss')) END), '[\pL\pN_]{2,}'), 'drama') THEN 1 ELSE 0 END AS pred FROM labelled), runs AS (SELECT unnest(range(10)) AS run),
ranked AS (
  SELECT r.run, l.movie_id, l.label, l.pred, md5('42:' || CAST(run AS VARCHAR) || ':' || CAST(movie_id AS VARCHAR)) AS digest,
         row_number() OVER (PARTITION BY r.run ORDER BY md5('42:' || CAST(run AS VARCHAR) || ':' || CAST(movie_id AS VARCHAR)), l.movie_id) - 1 AS position,
         count(*) OVER (PARTITION BY r.run) AS n
  FROM rule l CROSS JOIN runs r
), folded AS (
  SELECT run, movie_id, label, pred,
         CASE WHEN position < ceil(0.3 * n) THEN -1
              ELSE CAST((row_number() OVER (PARTITION BY run, position < ceil(0.3 * n) ORDER BY label, digest, movie_id) - 1) % 5 AS INTEGER) END AS fold
  FROM ranked
),
acc AS (SELECT run, fold, count_if(label = pred) / count(*) AS accuracy FROM folded WHERE fold >= 0 GROUP BY run, fold)
SELECT CAST(run AS INTEGER) AS run, CAST(arg_max(fold, (accuracy, -fold)) AS INTEGER) AS best_fold, max(accuracy) AS best_accuracy
FROM acc GROUP BY run
