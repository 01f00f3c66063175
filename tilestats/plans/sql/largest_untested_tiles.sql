-- The ten most populous untested tiles per country and slice.
-- uses: inhabited_slices, tile_features
SELECT country, year, d_type, quadkey, pop_2020,
       row_number() OVER (PARTITION BY country, year, d_type ORDER BY pop_2020 DESC, quadkey)::INT AS rank
FROM inhabited_slices JOIN (SELECT DISTINCT quadkey, country FROM tile_features) USING (quadkey)
WHERE country IS NOT NULL AND NOT is_tested
QUALIFY rank <= 10
