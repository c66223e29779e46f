WITH ntags AS (SELECT user_id, movie_id, '__tag__' || (CASE WHEN tag IS NULL OR tag IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '#N/A', '#NA', '<NA>', 'None') THEN 'nan' ELSE upper(replace(replace(replace(tag, ' ', '_'), '-', '_'), 'ß', 'ss')) END) AS tag, ts FROM tags),
freq AS (SELECT tag, count(movie_id) AS events FROM ntags GROUP BY tag),
top AS (SELECT tag, events, row_number() OVER (ORDER BY events DESC, tag ASC) AS rank FROM freq ORDER BY events DESC, tag ASC LIMIT 10),
kept AS (SELECT * FROM ntags WHERE tag IN (SELECT tag FROM top)), tok AS (SELECT movie_id, unnest(regexp_extract_all(lower(tag), '[\pL\pN_]{2,}')) AS token FROM kept WHERE movie_id IS NOT NULL),
tcount AS (SELECT movie_id, token, count(*) AS n FROM tok GROUP BY movie_id, token), hashed AS (
  SELECT movie_id, CAST(CAST(('0x' || substr(md5(token), 1, 8)) AS BIGINT) % 1024 AS INTEGER) AS bucket, sum(CASE WHEN CAST(('0x' || substr(md5(token), 1, 8)) AS BIGINT) >= 2147483648 THEN -n ELSE n END) AS s
  FROM tcount GROUP BY ALL HAVING s <> 0
), hv AS (SELECT movie_id, bucket, s / sum(abs(s)) OVER (PARTITION BY movie_id) AS value FROM hashed),
tc AS (SELECT movie_id, count(*) AS tag_count FROM kept WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT movie_id, bucket, value, tag_count FROM hv JOIN tc USING (movie_id)
