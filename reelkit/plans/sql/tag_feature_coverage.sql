WITH ntags AS (SELECT user_id, movie_id, '__tag__' || (CASE WHEN tag IS NULL OR tag IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '#N/A', '#NA', '<NA>', 'None') THEN 'nan' ELSE upper(replace(replace(replace(tag, ' ', '_'), '-', '_'), 'ß', 'ss')) END) AS tag, ts FROM tags),
freq AS (SELECT tag, count(movie_id) AS events FROM ntags GROUP BY tag),
ranked AS (SELECT tag, row_number() OVER (ORDER BY events DESC, tag ASC) AS rank FROM freq),
labelled AS (SELECT DISTINCT movie_id FROM movies WHERE movie_id IN (SELECT movie_id FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND movie_id IS NOT NULL)),
best AS (SELECT movie_id, min(rank) AS best FROM ntags JOIN ranked USING (tag) WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT CAST(top_n AS INTEGER) AS top_n, count(movie_id) AS labelled_movies, count(*) FILTER (movie_id IS NOT NULL AND best <= top_n) AS covered_movies,
  count(*) FILTER (movie_id IS NOT NULL AND best <= top_n) / nullif(count(movie_id), 0) AS share
FROM (VALUES (5), (10), (20), (50)) AS settings(top_n) LEFT JOIN (SELECT * FROM labelled LEFT JOIN best USING (movie_id)) ON true GROUP BY top_n
