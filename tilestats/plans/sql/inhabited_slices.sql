-- Every inhabited tile in every slice, with what was measured there.
-- uses: residents, tile_years
SELECT d_type, year, quadkey, grid.pop_2020, avg_d_kbps, coalesce(tests, 0) > 0 AS is_tested
FROM (FROM residents, (SELECT DISTINCT d_type, year FROM speed_tiles) WHERE pop_2020 > 0) grid
LEFT JOIN tile_years USING (d_type, year, quadkey)
