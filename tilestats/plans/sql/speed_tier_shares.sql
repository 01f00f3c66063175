-- The share of tested residents at or above three speeds, and the number of the others.
-- uses: inhabited_slices, tile_features
SELECT country, year, d_type, sum(pop_2020) FILTER (is_tested) AS population,
       coalesce(sum(pop_2020) FILTER (avg_d_kbps >= 10000), 0) / population AS share_10_mbps,
       coalesce(sum(pop_2020) FILTER (avg_d_kbps >= 25000), 0) / population AS share_25_mbps,
       coalesce(sum(pop_2020) FILTER (avg_d_kbps >= 100000), 0) / population AS share_100_mbps,
       coalesce(sum(pop_2020) FILTER (is_tested IS NOT TRUE), 0) AS untested_population
FROM inhabited_slices JOIN tile_features USING (quadkey)
WHERE country IS NOT NULL
GROUP BY country, year, d_type
HAVING population > 0
