-- Distinct tested zoom-16 tiles per country, type and period.
-- uses: tile_features
SELECT country, d_type, coalesce(year::VARCHAR, 'all') AS period, sum(tests)::BIGINT AS tests,
       count(DISTINCT quadkey) AS n_fine_tiles
FROM speed_tiles JOIN (SELECT DISTINCT quadkey AS parent, country FROM tile_features) ON parent = left(quadkey, 13)
WHERE tests > 0 AND regexp_full_match(quadkey, '[0-3]{16}') AND country IS NOT NULL
GROUP BY GROUPING SETS ((country, d_type, year), (country, d_type))
