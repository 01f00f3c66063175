-- Both means per region, each tile once.
-- uses: tile_years, tile_features, region_features
SELECT region, year, d_type, count(*) AS n_tiles, sum(tests)::BIGINT AS tests, coalesce(sum(pop_2020), 0) AS population,
       coalesce(sum(avg_d_kbps * tests), 0) / nullif(sum(tests), 0) / 1000 AS avg_d_mbps,
       coalesce(sum(avg_d_kbps * pop_2020), 0) / nullif(sum(pop_2020), 0) / 1000 AS avg_d_mbps_w
FROM tile_years
JOIN (SELECT DISTINCT quadkey, region FROM tile_features JOIN region_features USING (feature_id)) USING (quadkey)
GROUP BY region, year, d_type
