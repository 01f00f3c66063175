-- Column, row, corner and centre of every valid key that any job places.
WITH known AS (
    SELECT left(quadkey, digits) AS quadkey FROM speed_tiles, (VALUES (9), (11), (13), (99)) cuts(digits)
    UNION SELECT left(quadkey, 13) FROM tile_file_rows
    UNION SELECT quadkey FROM population_tiles
)
SELECT quadkey, length(quadkey)::INT AS zoom,
       ('0b' || translate(quadkey, '0123', '0101'))::BIGINT AS tile_x,
       ('0b' || translate(quadkey, '0123', '0011'))::BIGINT AS tile_y,
       360 * tile_x / 2 ^ zoom - 180 AS lon,
       degrees(atan(sinh(pi() * (1 - 2 * tile_y / 2 ^ zoom)))) AS lat,
       360 * (tile_x + 0.5) / 2 ^ zoom - 180 AS centre_lon,
       degrees(atan(sinh(pi() * (1 - 2 * (tile_y + 0.5) / 2 ^ zoom)))) AS centre_lat
FROM known
WHERE regexp_full_match(quadkey, '[0-3]{1,23}')
