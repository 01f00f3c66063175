-- Both means, and the untested residents, by population density.
-- uses: inhabited_slices, tile_features, tile_positions, tile_years
WITH densities AS (
    SELECT homes.*, country, tests, atan(sinh(pi() * (1 - (tile_y + 1) / 4096))) AS south,
           homes.pop_2020 / (6371.0072 ^ 2 * pi() / 4096 * (sin(radians(lat)) - sin(south))) AS density
    FROM (SELECT d_type, year, quadkey, pop_2020, avg_d_kbps, is_tested FROM inhabited_slices) homes
    JOIN tile_features USING (quadkey) JOIN tile_positions USING (quadkey)
    LEFT JOIN tile_years USING (d_type, year, quadkey)
    WHERE country IS NOT NULL
), classes AS (
    SELECT country, year, d_type,
           CASE WHEN density >= 1500 THEN 'city' WHEN density >= 300 THEN 'town' ELSE 'rural' END AS settlement,
           count(*) FILTER (is_tested) AS n_tiles, coalesce(sum(tests), 0)::BIGINT AS tests,
           coalesce(sum(pop_2020) FILTER (is_tested), 0) AS population,
           sum(avg_d_kbps * tests) / sum(tests) / 1000 AS avg_d_mbps,
           sum(avg_d_kbps * pop_2020) / population / 1000 AS avg_d_mbps_w,
           coalesce(sum(pop_2020) FILTER (is_tested IS NOT TRUE), 0) AS untested_population
    FROM densities
    GROUP BY 1, 2, 3, 4
)
SELECT * EXCLUDE (untested_population), tests / sum(tests) OVER whole AS test_share,
       population / sum(population) OVER whole AS pop_share, untested_population
FROM classes
WINDOW whole AS (PARTITION BY country, year, d_type)
QUALIFY sum(n_tiles) OVER whole > 0
