WITH ntags AS (
  SELECT movie_id, '__tag__' || (CASE WHEN tag IS NULL OR tag IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '#N/A', '#NA', '<NA>', 'None') THEN 'nan' ELSE upper(replace(replace(replace(tag, ' ', '_'), '-', '_'), 'ß', 'ss')) END) AS tag
  FROM tags WHERE movie_id IS NOT NULL
), tok AS (SELECT unnest(regexp_extract_all(lower(tag), '[\pL\pN_]{2,}')) AS token FROM ntags),
per_token AS (SELECT token, count(*) AS n, CAST(('0x' || substr(md5(token), 1, 8)) AS BIGINT) AS h FROM tok GROUP BY token)
SELECT CAST(h % 1024 AS INTEGER) AS bucket, count(*) AS tokens, count_if(h < 2147483648) AS positive_tokens,
       count_if(h >= 2147483648) AS negative_tokens, CAST(sum(n) AS BIGINT) AS occurrences
FROM per_token GROUP BY bucket
