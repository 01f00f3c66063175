-- Areas of touching slow tiles, by walking from every tile to all larger keys that it can reach.
-- uses: tile_years, tile_positions
WITH RECURSIVE slow AS (
    FROM tile_years JOIN tile_positions USING (quadkey) WHERE zoom = 13 AND avg_d_kbps > 0 AND avg_d_kbps < 25000
), links AS (
    SELECT d_type, year, origin AS quadkey, slow.quadkey AS neighbour
    FROM (SELECT d_type, year, quadkey AS origin, tile_x + dx AS tile_x, tile_y + dy AS tile_y
          FROM slow, range(-1, 2) across(dx), range(-1, 2) down(dy))
    JOIN slow USING (d_type, year, tile_x, tile_y)
), reached AS (
    SELECT d_type, year, quadkey, quadkey AS origin FROM slow
    UNION
    SELECT d_type, year, neighbour, origin
    FROM reached JOIN links USING (d_type, year, quadkey)
    WHERE neighbour > origin
)
SELECT d_type, year, area_id, count(*) AS n_tiles, sum(tests)::BIGINT AS tests,
       coalesce(sum(pop_2020), 0) AS population, sum(avg_d_kbps * tests) / sum(tests) AS avg_d_kbps
FROM slow JOIN (SELECT d_type, year, quadkey, min(origin) AS area_id FROM reached GROUP BY ALL)
    USING (d_type, year, quadkey)
GROUP BY d_type, year, area_id
