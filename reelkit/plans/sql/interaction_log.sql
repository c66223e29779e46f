SELECT movie_id, ts, 'rating' AS source FROM ratings
UNION ALL SELECT movie_id, ts, 'tag' AS source FROM tags
