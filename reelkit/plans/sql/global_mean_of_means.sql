WITH means AS (SELECT movie_id, avg(rating) AS m FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) GROUP BY movie_id)
SELECT avg(m) AS threshold, count(*) AS movies FROM means
