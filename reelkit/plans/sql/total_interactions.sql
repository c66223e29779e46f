WITH events AS (
  SELECT movie_id, 'rating' AS source FROM ratings WHERE movie_id IS NOT NULL AND ts IS NOT NULL
  UNION ALL SELECT movie_id, 'tag' FROM tags WHERE movie_id IS NOT NULL AND ts IS NOT NULL
)
SELECT movie_id, count(*) AS total_interacts, count_if(source = 'rating') AS ratings, count_if(source = 'tag') AS tags
FROM events GROUP BY movie_id
