WITH means AS (
  SELECT movie_id, avg(rating) AS mean_rating, count(*) AS n FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) GROUP BY movie_id
), thr AS (SELECT avg(mean_rating) AS threshold FROM means),
cat AS (SELECT DISTINCT ON (movie_id) movie_id, title, genres FROM movies WHERE movie_id IS NOT NULL ORDER BY movie_id),
labelled AS (
  SELECT c.movie_id, c.title, c.genres, m.mean_rating,
         CASE WHEN m.mean_rating > t.threshold THEN 1 ELSE 0 END AS label, t.threshold
  FROM cat c JOIN means m USING (movie_id) CROSS JOIN thr t
),
gtok AS (SELECT movie_id, unnest(regexp_extract_all(lower(CASE WHEN genres IS NULL OR genres IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '#N/A', '#NA', '<NA>', 'None') THEN 'nan' ELSE upper(replace(replace(replace(genres, ' ', '_'), '-', '_'), 'ß', 'ss')) END), '[\pL\pN_]{2,}')) AS token FROM labelled),
gcount AS (SELECT movie_id, token, count(*) AS n FROM gtok GROUP BY movie_id, token),
ntags AS (SELECT user_id, movie_id, '__tag__' || (CASE WHEN tag IS NULL OR tag IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '#N/A', '#NA', '<NA>', 'None') THEN 'nan' ELSE upper(replace(replace(replace(tag, ' ', '_'), '-', '_'), 'ß', 'ss')) END) AS tag, ts FROM tags),
freq AS (SELECT tag, count(movie_id) AS events FROM ntags GROUP BY tag),
top AS (SELECT tag, events, row_number() OVER (ORDER BY events DESC, tag ASC) AS rank FROM freq ORDER BY events DESC, tag ASC LIMIT 10),
kept AS (SELECT * FROM ntags WHERE tag IN (SELECT tag FROM top)),
tok AS (SELECT movie_id, unnest(regexp_extract_all(lower(tag), '[\pL\pN_]{2,}')) AS token FROM kept WHERE movie_id IS NOT NULL),
tcount AS (SELECT movie_id, token, count(*) AS n FROM tok GROUP BY movie_id, token),
tc AS (SELECT movie_id, count(*) AS tag_count FROM kept WHERE movie_id IS NOT NULL GROUP BY movie_id),
events AS (
  SELECT movie_id, ts FROM ratings WHERE movie_id IS NOT NULL AND ts IS NOT NULL
  UNION ALL SELECT movie_id, ts FROM kept WHERE movie_id IS NOT NULL AND ts IS NOT NULL
),
daily AS (
  SELECT movie_id, CAST(floor(ts / 86400) AS BIGINT) AS d, count(*) AS c FROM events GROUP BY movie_id, d
), stats AS (
  SELECT movie_id, count(*) AS active_days, max(c) AS max_day_interacts, avg(c) AS mean_day_interacts,
         coalesce(var_samp(c), 0) AS var_day_interacts, sum(c) AS total_interacts
  FROM daily GROUP BY movie_id
),
entries AS (SELECT movie_id, 'genre_' || token AS name, CAST(n AS DOUBLE) AS value FROM gcount UNION ALL SELECT movie_id, 'term_' || token, CAST(n AS DOUBLE) FROM tcount),
fmap AS (SELECT movie_id, map_from_entries(list((name, value))) AS features FROM entries GROUP BY movie_id),
raw_edges AS (
  SELECT list_transform(quantile_cont(total_interacts, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]), lambda e: round(e, 9)) AS e FROM stats
), edges AS (
  SELECT list_filter(e, lambda x, i: i = 1 OR x - e[i - 1] > 1e-8) AS edges FROM raw_edges
),
lohi AS (SELECT min(max_day_interacts) AS lo, max(max_day_interacts) AS hi FROM stats),
binned AS (SELECT movie_id, CAST(CASE WHEN hi = lo THEN 0 ELSE (CASE WHEN lo + 1 * (hi - lo) / 3 <= max_day_interacts THEN 1 ELSE 0 END) + (CASE WHEN lo + 2 * (hi - lo) / 3 <= max_day_interacts THEN 1 ELSE 0 END) END AS INTEGER) AS max_bin, CAST(len(list_filter(edges, lambda x, i: i > 1 AND i < len(edges) AND x <= total_interacts)) AS INTEGER) AS total_bin FROM stats, edges, lohi)
SELECT l.movie_id, l.title, CASE WHEN l.genres IS NULL OR l.genres IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '#N/A', '#NA', '<NA>', 'None') THEN 'nan' ELSE upper(replace(replace(replace(l.genres, ' ', '_'), '-', '_'), 'ß', 'ss')) END AS genres, l.mean_rating, l.label, CAST(coalesce(tc.tag_count, 0) AS BIGINT) AS tag_count, coalesce(b.max_bin, 0) AS max_bin, coalesce(b.total_bin, 0) AS total_bin, coalesce(f.features, MAP {}::MAP(VARCHAR, DOUBLE)) AS features
FROM labelled l LEFT JOIN tc ON tc.movie_id = l.movie_id LEFT JOIN binned b ON b.movie_id = l.movie_id LEFT JOIN fmap f ON f.movie_id = l.movie_id
