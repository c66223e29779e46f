SELECT DISTINCT ON (movie_id) movie_id, regexp_extract_all(lower(CASE WHEN genres IS NULL OR genres IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '#N/A', '#NA', '<NA>', 'None') THEN 'nan' ELSE upper(replace(replace(replace(genres, ' ', '_'), '-', '_'), 'ß', 'ss')) END), '[\pL\pN_]{2,}') AS tokens FROM movies WHERE movie_id IS NOT NULL ORDER BY movie_id
