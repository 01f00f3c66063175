-- Areas of at least 1,000 tests. Tiles whose group is still short go on to the next zoom.
-- uses: tile_years
WITH RECURSIVE tried AS (
    SELECT d_type, year, quadkey, avg_d_kbps, tests, pop_2020, 13 AS zoom, tests >= 1000 AS settled
    FROM tile_years
    WHERE regexp_full_match(quadkey, '[0-3]{13}') AND tests > 0
    UNION ALL
    SELECT d_type, year, quadkey, avg_d_kbps, tests, pop_2020, zoom - 1,
           zoom = 2 OR sum(tests) OVER (PARTITION BY d_type, year, left(quadkey, zoom - 1)) >= 1000
    FROM tried
    WHERE NOT settled
)
SELECT d_type, year, left(quadkey, zoom) AS quadkey, zoom, count(*) AS n_tiles, sum(tests)::BIGINT AS tests,
       coalesce(sum(pop_2020), 0) AS population, sum(avg_d_kbps * tests) / sum(tests) AS avg_d_kbps
FROM tried
WHERE settled
GROUP BY 1, 2, 3, 4
