SELECT movie_id, avg(rating) AS mean_rating, count(*) AS ratings
FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) GROUP BY movie_id
