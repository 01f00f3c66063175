-- Both means per district and slice.
-- uses: tile_years, containment, districts
SELECT district_id, year, d_type, name_en, count(*) AS n_tiles, sum(tests)::BIGINT AS tests,
       coalesce(sum(avg_d_kbps * tests), 0) / nullif(sum(tests), 0) / 1000 AS avg_d_mbps,
       coalesce(sum(avg_d_kbps * pop_2020), 0) / nullif(sum(pop_2020), 0) / 1000 AS avg_d_mbps_w
FROM tile_years JOIN containment USING (quadkey) JOIN districts ON id = district_id
WHERE layer = 'district' AND anchor = 'corner'
GROUP BY district_id, year, d_type, name_en
