-- Every yearly tile beside itself a year earlier.
-- uses: tile_years
SELECT d_type, year, quadkey, avg_d_kbps, tests, avg_d_kbps_last, tests_last,
       avg_d_kbps / nullif(avg_d_kbps_last, 0) AS speed_ratio
FROM tile_years
LEFT JOIN (SELECT d_type, year + 1 AS year, quadkey, avg_d_kbps AS avg_d_kbps_last, tests AS tests_last FROM tile_years)
    USING (d_type, year, quadkey)
