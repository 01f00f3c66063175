-- Yearly tiles, once for each named feature that contains them.
-- uses: tile_years, tile_features
SELECT *, coalesce(avg_d_kbps, 0) / 1000 AS mbps, coalesce(pop_2020, 0) AS people
FROM tile_years JOIN tile_features USING (quadkey)
WHERE country IS NOT NULL
