-- Yearly tiles by how many named features contain them.
-- uses: tile_years, tile_features
SELECT year, d_type,
       CASE WHEN NOT regexp_full_match(quadkey, '[0-3]+') THEN 'bad_key'
            WHEN n = 1 THEN 'once' WHEN n > 1 THEN 'several' ELSE 'no_country' END AS outcome,
       count(*) AS n_tiles, sum(tests)::BIGINT AS tests, coalesce(sum(pop_2020), 0) AS population
FROM tile_years LEFT JOIN (SELECT quadkey, count(country) AS n FROM tile_features GROUP BY quadkey) USING (quadkey)
GROUP BY 1, 2, 3
