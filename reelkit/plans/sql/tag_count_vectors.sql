WITH ntags AS (SELECT movie_id, '__tag__' || (CASE WHEN tag IS NULL OR tag IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '#N/A', '#NA', '<NA>', 'None') THEN 'nan' ELSE upper(replace(replace(replace(tag, ' ', '_'), '-', '_'), 'ß', 'ss')) END) AS tag FROM tags), tok AS (SELECT movie_id, unnest(regexp_extract_all(lower(tag), '[\pL\pN_]{2,}')) AS token FROM ntags WHERE movie_id IS NOT NULL),
tcount AS (SELECT movie_id, token, count(*) AS n FROM tok GROUP BY movie_id, token),
vocab AS (SELECT token, CAST(row_number() OVER (ORDER BY token) - 1 AS INTEGER) AS feature_index FROM (SELECT DISTINCT token FROM tcount))
SELECT movie_id, token, CAST(n AS BIGINT) AS n, feature_index FROM tcount JOIN vocab USING (token)
