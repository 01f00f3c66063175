-- The versions of quarterly files, with age 1 for the current one.
WITH guessed AS (
    SELECT *, split_part(split_part(file_path, '/', 1), '=', 2) AS d_type,
           try_cast(split_part(split_part(file_path, '/', 2), '=', 2) AS INT) AS year,
           try_cast(split_part(split_part(file_path, '/', 3), '=', 2) AS TINYINT)::INT AS quarter
    FROM tile_files
)
SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY modified_at DESC, file_id DESC) AS age
FROM guessed
WHERE d_type IN ('fixed', 'mobile') AND year BETWEEN 0 AND 9999 AND quarter BETWEEN 1 AND 4
  AND file_path = printf('type=%s/year=%04d/quarter=%d/%04d-%02d-01_performance_%s_tiles.parquet',
                         d_type, year, quarter, year, 3 * quarter - 2, d_type)
