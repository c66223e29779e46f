SELECT tag, '__tag__' || (CASE WHEN tag IS NULL OR tag IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '#N/A', '#NA', '<NA>', 'None') THEN 'nan' ELSE upper(replace(replace(replace(tag, ' ', '_'), '-', '_'), 'ß', 'ss')) END) AS normalized, count(*) AS rows FROM tags GROUP BY tag
