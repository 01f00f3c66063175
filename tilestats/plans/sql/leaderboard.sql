-- Both rankings per region and slice.
-- uses: country_summary, region_features
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY region, year, d_type ORDER BY avg_d_mbps DESC, feature_id)::INT AS rank,
           row_number() OVER (PARTITION BY region, year, d_type
                              ORDER BY avg_d_mbps_w DESC NULLS LAST, avg_d_mbps DESC, feature_id)::INT AS rank_w
    FROM country_summary
    JOIN (FROM region_features QUALIFY feature_id = min(feature_id) OVER (PARTITION BY region, country)) USING (country)
    WHERE k_tests >= 1
)
SELECT region, year, d_type, country, feature_id, rank, avg_d_mbps AS mbps, rank_w, avg_d_mbps_w AS mbps_w,
       rank_w - rank AS rank_shift,
       round_even((k_tests * 10)::BIGINT * 1000000 / nullif(pop_est, 0), 0) / 10 AS tests_per_1000
FROM ranked
