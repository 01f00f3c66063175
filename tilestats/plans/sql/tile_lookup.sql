-- Every valid measured or populated tile with its features, or with nulls.
-- uses: tile_features
SELECT *
FROM (SELECT left(quadkey, 13) AS quadkey FROM speed_tiles UNION SELECT quadkey FROM population_tiles)
LEFT JOIN tile_features USING (quadkey)
WHERE regexp_full_match(quadkey, '[0-3]+')
