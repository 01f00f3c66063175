-- Test-weighted means and population per zoom-13 tile and year.
-- uses: tile_rows, residents
SELECT d_type, year, quadkey,
       coalesce(sum(avg_d_kbps * tests), 0) / nullif(sum(tests), 0) AS avg_d_kbps,
       coalesce(sum(avg_u_kbps * tests), 0) / nullif(sum(tests), 0) AS avg_u_kbps,
       coalesce(sum(avg_lat_ms * tests), 0) / nullif(sum(tests), 0) AS avg_lat_ms,
       coalesce(sum(tests), 0)::BIGINT AS tests,
       coalesce(sum(devices), 0)::BIGINT AS devices,
       max(pop_2020) AS pop_2020
FROM tile_rows LEFT JOIN residents USING (quadkey)
GROUP BY d_type, year, quadkey
