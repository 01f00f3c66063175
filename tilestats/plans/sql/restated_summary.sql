-- The published figures under the refreshed population, beside those under the first.
-- uses: placed_tiles, refreshed_population
WITH editions AS (
    SELECT 'old' AS edition, country, year, d_type, mbps, tests, people FROM placed_tiles
    UNION ALL
    SELECT 'new', country, year, d_type, mbps, tests, coalesce(refreshed.pop_2020, 0)
    FROM placed_tiles LEFT JOIN refreshed_population refreshed USING (quadkey)
), figures AS (
    SELECT edition, country, year, d_type,
           round_even(round(10 * sum(mbps * tests) / nullif(sum(tests), 0), 8), 0) / 10 AS avg_d_mbps,
           round_even(round(10 * sum(mbps * people) / nullif(sum(people), 0), 8), 0) / 10 AS avg_d_mbps_w,
           round_even(sum(tests) / 100, 0) / 10 AS k_tests, sum(people) AS population
    FROM editions
    GROUP BY edition, country, year, d_type
), ranked AS (
    SELECT figures.*,
           if(k_tests < 1, NULL, row_number() OVER (PARTITION BY edition, year, d_type, k_tests < 1
               ORDER BY avg_d_mbps_w DESC NULLS LAST, avg_d_mbps DESC, feature_id))::INT AS rank_w
    FROM figures
    JOIN (SELECT name_en AS country, min(feature_id) AS feature_id FROM boundaries GROUP BY 1) USING (country)
)
SELECT later.* EXCLUDE (edition), earlier.avg_d_mbps_w AS old_avg_d_mbps_w, earlier.population AS old_population,
       earlier.rank_w AS old_rank_w
FROM ranked later JOIN ranked earlier USING (country, year, d_type)
WHERE later.edition = 'new' AND earlier.edition = 'old'
