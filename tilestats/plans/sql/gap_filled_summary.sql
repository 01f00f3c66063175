-- The population-weighted mean over measured tiles, and over those with an estimate too.
-- uses: filled_tiles, tile_features, residents, country_means
SELECT country, year, d_type, sum(pop_2020) AS population,
       coalesce(sum(pop_2020) FILTER (hops = 0), 0) / population AS measured_share,
       coalesce(sum(pop_2020) FILTER (hops > 0), 0) / population AS estimated_share,
       max(mean_w) AS published_mbps_w,
       sum(avg_d_kbps * pop_2020) FILTER (hops = 0) / sum(pop_2020) FILTER (hops = 0) / 1000 AS measured_mbps_w,
       sum(avg_d_kbps * pop_2020) / sum(pop_2020) FILTER (hops >= 0) / 1000 AS filled_mbps_w
FROM filled_tiles JOIN tile_features USING (quadkey) JOIN residents USING (quadkey)
LEFT JOIN country_means USING (country, year, d_type)
WHERE country IS NOT NULL
GROUP BY country, year, d_type
