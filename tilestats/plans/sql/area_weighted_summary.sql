-- Both means with tiles split among countries by area.
-- uses: tile_years, tile_shares
SELECT country, year, d_type, count(*) AS n_tiles, sum(tests * share) AS tests,
       coalesce(sum(pop_2020 * share), 0) AS population,
       coalesce(sum(avg_d_kbps * tests * share), 0) / nullif(sum(tests * share), 0) / 1000 AS avg_d_mbps,
       coalesce(sum(avg_d_kbps * pop_2020 * share), 0) / nullif(sum(pop_2020 * share), 0) / 1000 AS avg_d_mbps_w
FROM tile_years JOIN tile_shares USING (quadkey)
WHERE country IS NOT NULL
GROUP BY country, year, d_type
