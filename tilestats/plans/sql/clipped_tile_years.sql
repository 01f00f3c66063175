-- The yearly tiles, once for each named feature that contains their corner.
-- uses: tile_years, tile_features
SELECT tile_years.*, feature_id, country
FROM tile_years JOIN tile_features USING (quadkey)
WHERE country IS NOT NULL
