-- Yearly tiles from the current quarterly files of 2019 to 2024.
-- uses: coerced_measures, file_versions, residents
WITH speeds AS (
    SELECT d_type, year, left(quadkey, 13) AS quadkey,
           coalesce(sum(avg_d_kbps * tests), 0) / nullif(sum(tests), 0) AS avg_d_kbps,
           coalesce(sum(avg_u_kbps * tests), 0) / nullif(sum(tests), 0) AS avg_u_kbps,
           coalesce(sum(avg_lat_ms * tests), 0) / nullif(sum(tests), 0) AS avg_lat_ms,
           coalesce(sum(tests), 0) AS tests,
           coalesce(sum(devices), 0) AS devices
    FROM coerced_measures JOIN file_versions USING (file_id)
    WHERE age = 1 AND year BETWEEN 2019 AND 2024 AND quadkey IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT * FROM speeds LEFT JOIN residents USING (quadkey)
