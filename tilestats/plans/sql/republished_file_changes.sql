-- Tiles whose sorted lists of rows differ between the last two versions of a file.
-- uses: file_versions
WITH compared AS (
    SELECT d_type, year, quarter, quadkey, age, to_json([avg_d_kbps, avg_u_kbps, avg_lat_ms, tests, devices]) AS line
    FROM tile_file_rows JOIN file_versions USING (file_id)
    WHERE quadkey IS NOT NULL AND age <= 2 AND file_path IN (SELECT file_path FROM file_versions WHERE age = 2)
)
SELECT d_type, year, quarter, quadkey,
       CASE WHEN max(age) = 1 THEN 'added' WHEN min(age) = 2 THEN 'removed' ELSE 'revised' END AS change,
       count(*) FILTER (age = 2) AS rows_before, count(*) FILTER (age = 1) AS rows_after
FROM compared
GROUP BY d_type, year, quarter, quadkey
HAVING list_sort(list(line) FILTER (age = 1)) IS DISTINCT FROM list_sort(list(line) FILTER (age = 2))
