-- The tested share of each country's residents.
-- uses: inhabited_slices, tile_features
SELECT country, year, d_type, count(*) AS n_tiles, sum(pop_2020) AS population, count(*) FILTER (is_tested) AS n_tested,
       coalesce(sum(pop_2020) FILTER (is_tested), 0) AS tested_population, tested_population / population AS coverage
FROM inhabited_slices JOIN tile_features USING (quadkey)
WHERE country IS NOT NULL
GROUP BY country, year, d_type
