-- The value of every feature on every map, and how often it counts toward the edges.
-- uses: country_summary, region_features
WITH shown AS (
    SELECT 'quantile' AS map_kind, *, count(*) OVER (PARTITION BY region, year, d_type, country) AS copies
    FROM (FROM region_features, (SELECT DISTINCT year, d_type FROM country_summary))
    LEFT JOIN country_summary USING (country, year, d_type)
    UNION ALL BY NAME
    SELECT 'decile' AS map_kind, *, 1 AS copies FROM region_features JOIN country_summary USING (country)
)
SELECT map_kind, region, year, d_type, metric, feature_id, country, copies,
       CASE WHEN k_tests < 1 THEN NULL WHEN metric = 'tests' THEN avg_d_mbps ELSE avg_d_mbps_w END AS value
FROM shown, (VALUES ('tests'), ('population')) metrics(metric)
