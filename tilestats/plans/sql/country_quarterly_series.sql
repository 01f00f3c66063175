-- Three measures under both weights per country and quarter.
-- uses: tile_quarters, tile_features, residents
SELECT country, year, d_type, quarter, sum(tests)::BIGINT AS tests,
       coalesce(sum(avg_d_kbps * tests), 0) / nullif(sum(tests), 0) / 1000 AS avg_d_mbps,
       coalesce(sum(avg_u_kbps * tests), 0) / nullif(sum(tests), 0) / 1000 AS avg_u_mbps,
       coalesce(sum(avg_lat_ms * tests), 0) / nullif(sum(tests), 0) AS avg_lat_ms,
       coalesce(sum(avg_d_kbps * pop_2020), 0) / nullif(sum(pop_2020), 0) / 1000 AS avg_d_mbps_w,
       coalesce(sum(avg_u_kbps * pop_2020), 0) / nullif(sum(pop_2020), 0) / 1000 AS avg_u_mbps_w,
       coalesce(sum(avg_lat_ms * pop_2020), 0) / nullif(sum(pop_2020), 0) AS avg_lat_ms_w
FROM tile_quarters JOIN tile_features USING (quadkey) LEFT JOIN residents USING (quadkey)
WHERE country IS NOT NULL
GROUP BY country, year, d_type, quarter
