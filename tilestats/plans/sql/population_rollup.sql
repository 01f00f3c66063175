-- Population per zoom-9 tile.
-- uses: residents
SELECT left(quadkey, 9) AS quadkey, coalesce(sum(pop_2020), 0) AS pop_2020, count(*) AS n_tiles
FROM residents
GROUP BY 1
