-- Both means per country at three tile sizes.
-- uses: tile_pyramid, tile_features
SELECT zoom, country, year, d_type, count(*) AS n_tiles, sum(tests)::BIGINT AS tests,
       coalesce(sum(avg_d_kbps * tests), 0) / nullif(sum(tests), 0) / 1000 AS avg_d_mbps,
       coalesce(sum(avg_d_kbps * pop_2020), 0) / nullif(sum(pop_2020), 0) / 1000 AS avg_d_mbps_w
FROM tile_pyramid JOIN tile_features USING (quadkey)
WHERE zoom IN (9, 11, 13) AND country IS NOT NULL
GROUP BY zoom, country, year, d_type
