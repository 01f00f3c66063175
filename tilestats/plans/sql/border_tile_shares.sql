-- The area shares of the population tiles.
-- uses: tile_shares
SELECT * FROM tile_shares SEMI JOIN population_tiles USING (quadkey)
