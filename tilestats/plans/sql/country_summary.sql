-- The published figures.
-- uses: country_means
SELECT country, year, d_type,
       round_even(round(mean * 10, 8), 0) / 10 AS avg_d_mbps,
       round_even(round(mean_w * 10, 8), 0) / 10 AS avg_d_mbps_w,
       round_even(all_tests / 100, 0) / 10 AS k_tests
FROM country_means
