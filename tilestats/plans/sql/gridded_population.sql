-- Usable grid cells summed into zoom-13 tiles.
WITH cells AS (
    SELECT pop, lon, sin(radians(least(greatest(lat, -85.05112878), 85.05112878))) AS s
    FROM population_cells
    WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AND pop >= 0 AND isfinite(lon + lat + pop)
), positions AS (
    SELECT pop,
           least(greatest(floor((lon + 180) / 360 * 8192 + 1 / 512), 0), 8191)::INT AS x,
           least(greatest(floor((0.5 - ln((1 + s) / (1 - s)) / (4 * pi())) * 8192 + 1 / 512), 0), 8191)::INT AS y
    FROM cells
)
SELECT array_to_string([((x >> i) & 1) + 2 * ((y >> i) & 1) FOR i IN range(12, -1, -1)], '') AS quadkey,
       sum(pop) AS pop_2020, count(*) AS n_cells
FROM positions
GROUP BY 1
