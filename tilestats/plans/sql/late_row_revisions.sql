-- Country means from the rows that came on time, beside those from all rows.
-- uses: tile_rows, tile_features, residents, country_means
WITH early_tiles AS (
    SELECT d_type, year, quadkey, coalesce(sum(tests), 0) AS tests,
           coalesce(sum(avg_d_kbps * tests) / nullif(sum(tests), 0), 0) / 1000 AS mbps
    FROM tile_rows
    WHERE epoch(received_at) < epoch(make_date(year, 1, 1) + to_months(3 * quarter + 3))
    GROUP BY d_type, year, quadkey
), early AS (
    SELECT country, year, d_type, sum(tests) AS early_tests, sum(mbps * tests) / nullif(sum(tests), 0) AS on_time_mbps,
           sum(mbps * pop_2020) / nullif(sum(pop_2020), 0) AS on_time_mbps_w
    FROM early_tiles JOIN tile_features USING (quadkey) LEFT JOIN residents USING (quadkey)
    GROUP BY country, year, d_type
)
SELECT country, year, d_type, all_tests::BIGINT AS tests, (all_tests - coalesce(early_tests, 0))::BIGINT AS late_tests,
       on_time_mbps, mean AS final_mbps, on_time_mbps_w, mean_w AS final_mbps_w
FROM country_means LEFT JOIN early USING (country, year, d_type)
