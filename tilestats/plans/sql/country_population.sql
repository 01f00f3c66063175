-- Tiled population per country beside the boundary file's estimate.
-- uses: residents, tile_features
WITH estimates AS (
    SELECT name_en AS country, sum(pop_est)::BIGINT AS pop_est FROM boundaries WHERE name_en IS NOT NULL GROUP BY 1
)
SELECT country, count(quadkey) AS n_tiles, coalesce(sum(pop_2020), 0) AS population, pop_est,
       population / nullif(pop_est, 0) AS ratio
FROM estimates LEFT JOIN (FROM residents JOIN tile_features USING (quadkey)) USING (country)
GROUP BY country, pop_est
