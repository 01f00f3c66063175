-- The published figures from the raw files and the population grid.
-- uses: synced_tile_years, gridded_population, tile_features
SELECT country, year, d_type,
       round_even(round(coalesce(sum(avg_d_kbps * tests), 0) / nullif(sum(tests), 0) / 100, 8), 0) / 10 AS avg_d_mbps,
       round_even(round(coalesce(sum(avg_d_kbps * grid.pop_2020), 0) / nullif(sum(grid.pop_2020), 0) / 100, 8), 0) / 10
           AS avg_d_mbps_w,
       round_even(sum(tests) / 100, 0) / 10 AS k_tests
FROM synced_tile_years JOIN tile_features USING (quadkey) LEFT JOIN gridded_population grid USING (quadkey)
WHERE country IS NOT NULL
GROUP BY country, year, d_type
