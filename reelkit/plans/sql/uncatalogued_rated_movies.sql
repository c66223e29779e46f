WITH r AS (
  SELECT movie_id, count(*) AS ratings, avg(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END) AS mean_rating
  FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
), t AS (SELECT movie_id, count(*) AS tags FROM tags WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT coalesce(r.movie_id, t.movie_id) AS movie_id, CAST(coalesce(r.ratings, 0) AS BIGINT) AS ratings,
       CAST(coalesce(t.tags, 0) AS BIGINT) AS tags, r.mean_rating
FROM r FULL OUTER JOIN t ON r.movie_id = t.movie_id
WHERE coalesce(r.movie_id, t.movie_id) NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL)
