-- Ranks by year among the features of each region's first five countries.
-- uses: country_summary, region_features, region_countries
WITH entries AS (
    SELECT region, year, d_type, unnest(['tests', 'population']) AS metric, feature_id, country,
           unnest([avg_d_mbps, avg_d_mbps_w]) AS value
    FROM region_features JOIN region_countries USING (region, country) JOIN country_summary USING (country)
    WHERE position <= 5 AND k_tests >= 1
)
SELECT *,
       row_number() OVER (PARTITION BY region, year, d_type, metric
                          ORDER BY value DESC NULLS LAST, feature_id)::INT AS rank,
       year = max(year) OVER (PARTITION BY region, d_type) AS is_latest
FROM entries
