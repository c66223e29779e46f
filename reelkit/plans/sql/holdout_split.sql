WITH means AS (
  SELECT movie_id, avg(rating) AS mean_rating, count(*) AS n FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) GROUP BY movie_id
), thr AS (SELECT avg(mean_rating) AS threshold FROM means),
cat AS (SELECT DISTINCT ON (movie_id) movie_id, title, genres FROM movies WHERE movie_id IS NOT NULL ORDER BY movie_id),
labelled AS (
  SELECT c.movie_id, c.title, c.genres, m.mean_rating,
         CASE WHEN m.mean_rating > t.threshold THEN 1 ELSE 0 END AS label, t.threshold
  FROM cat c JOIN means m USING (movie_id) CROSS JOIN thr t
),
ranked AS (
  SELECT movie_id, label, md5('42:0:' || CAST(movie_id AS VARCHAR)) AS digest,
         row_number() OVER (ORDER BY md5('42:0:' || CAST(movie_id AS VARCHAR)), movie_id) - 1 AS position,
         count(*) OVER () AS n
  FROM labelled
), split AS (SELECT *, CASE WHEN position < ceil(0.3 * n) THEN 'test' ELSE 'train' END AS split FROM ranked),
folds AS (
  SELECT movie_id, label, CAST((row_number() OVER (ORDER BY label, digest, movie_id) - 1) % 5 AS INTEGER) AS fold
  FROM split WHERE split = 'train'
)
SELECT movie_id, split, CAST(position AS BIGINT) AS position FROM split
