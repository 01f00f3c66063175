-- Every usable district with the published figures of its name.
-- uses: tile_years, containment, districts
WITH figures AS (
    SELECT name_en, year, d_type,
           round_even(round(coalesce(sum(avg_d_kbps * tests), 0) / nullif(sum(tests), 0) / 100, 8), 0) / 10
               AS avg_d_mbps,
           round_even(round(coalesce(sum(avg_d_kbps * pop_2020), 0) / nullif(sum(pop_2020), 0) / 100, 8), 0) / 10
               AS avg_d_mbps_w,
           round_even(sum(tests) / 100, 0) / 10 AS k_tests
    FROM tile_years JOIN containment USING (quadkey) JOIN districts ON id = district_id
    WHERE layer = 'district' AND anchor = 'corner'
    GROUP BY name_en, year, d_type
)
SELECT district_id, year, d_type, name_en, region_wb, pop_est, gdp_md_est, iso_n3, wb_a3,
       avg_d_mbps, avg_d_mbps_w, k_tests, geometry
FROM districts LEFT JOIN figures USING (name_en)
WHERE status = 'ok'
