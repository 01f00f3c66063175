-- The text rows of the current quarterly files of 2019 to 2024.
-- uses: file_versions
SELECT d_type, year, quarter, tile_file_rows.*
FROM tile_file_rows JOIN file_versions USING (file_id)
WHERE age = 1 AND year BETWEEN 2019 AND 2024
