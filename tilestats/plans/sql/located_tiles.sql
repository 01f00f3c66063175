-- Every distinct raw key with its position, if it has one.
-- uses: tile_positions
SELECT *
FROM (SELECT DISTINCT quadkey FROM speed_tiles WHERE quadkey IS NOT NULL) LEFT JOIN tile_positions USING (quadkey)
