WITH known AS (SELECT DISTINCT movie_id FROM movies WHERE movie_id IS NOT NULL)
SELECT 'movies' AS "table", 'repeated_movie_id' AS "check", (SELECT count(*) - count(DISTINCT movie_id) FROM movies) AS rows
UNION ALL SELECT 'movies', 'null_title', (SELECT count_if(title IS NULL) FROM movies)
UNION ALL SELECT 'movies', 'null_genres', (SELECT count_if(genres IS NULL OR genres IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '#N/A', '#NA', '<NA>', 'None')) FROM movies)
UNION ALL SELECT 'ratings', 'null_movie_id', (SELECT count_if(movie_id IS NULL) FROM ratings)
UNION ALL SELECT 'ratings', 'null_ts', (SELECT count_if(ts IS NULL) FROM ratings)
UNION ALL SELECT 'ratings', 'missing_rating', (SELECT count_if(rating IS NULL OR isnan(rating)) FROM ratings)
UNION ALL SELECT 'ratings', 'rating_out_of_range', (SELECT count_if(rating IS NOT NULL AND NOT isnan(rating) AND (rating < 0.5 OR rating > 5.0)) FROM ratings)
UNION ALL SELECT 'ratings', 'uncatalogued_movie', (SELECT count(*) FROM ratings WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM known))
UNION ALL SELECT 'ratings', 'repeated_row', (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) FROM ratings)
UNION ALL SELECT 'tags', 'null_movie_id', (SELECT count_if(movie_id IS NULL) FROM tags)
UNION ALL SELECT 'tags', 'null_ts', (SELECT count_if(ts IS NULL) FROM tags)
UNION ALL SELECT 'tags', 'null_tag', (SELECT count_if(tag IS NULL OR tag IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '#N/A', '#NA', '<NA>', 'None')) FROM tags)
UNION ALL SELECT 'tags', 'uncatalogued_movie', (SELECT count(*) FROM tags WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM known))
UNION ALL SELECT 'tags', 'repeated_row', (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tags)) FROM tags)
