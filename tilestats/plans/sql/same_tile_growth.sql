-- Growth over all tiles and over those measured in both years.
-- uses: country_means, placed_tiles, tile_yoy_change
WITH matched AS (
    SELECT country, year, d_type, count(*) AS n,
           sum(people * avg_d_kbps) / nullif(sum(people * avg_d_kbps_last), 0) AS same_tile_ratio
    FROM placed_tiles JOIN tile_yoy_change USING (d_type, year, quadkey, avg_d_kbps)
    WHERE people > 0 AND avg_d_kbps_last IS NOT NULL
    GROUP BY country, year, d_type
)
SELECT country, year, d_type, mean_w / nullif(earlier_mean, 0) AS all_tile_ratio, coalesce(n, 0) AS n_matched,
       same_tile_ratio
FROM country_means
JOIN (SELECT country, year + 1 AS year, d_type, mean_w AS earlier_mean FROM country_means) USING (country, year, d_type)
LEFT JOIN matched USING (country, year, d_type)
