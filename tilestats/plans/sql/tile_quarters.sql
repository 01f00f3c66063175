-- Test-weighted means per zoom-13 tile and quarter.
-- uses: tile_rows
SELECT d_type, year, quarter, quadkey,
       coalesce(sum(avg_d_kbps * tests), 0) / nullif(sum(tests), 0) AS avg_d_kbps,
       coalesce(sum(avg_u_kbps * tests), 0) / nullif(sum(tests), 0) AS avg_u_kbps,
       coalesce(sum(avg_lat_ms * tests), 0) / nullif(sum(tests), 0) AS avg_lat_ms,
       coalesce(sum(tests), 0)::BIGINT AS tests,
       coalesce(sum(devices), 0)::BIGINT AS devices
FROM tile_rows
GROUP BY d_type, year, quarter, quadkey
