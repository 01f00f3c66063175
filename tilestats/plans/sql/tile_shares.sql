-- Area shares. Each ring is pressed into the tile's rectangle, and the area of what is left is summed edge by edge.
-- uses: tile_positions, outline_vertices
WITH tiles AS (
    SELECT quadkey, lon AS west, 360 / 8192 AS width, lat AS north,
           degrees(atan(sinh(pi() * (1 - (tile_y + 1) / 4096)))) AS south
    FROM tile_positions
    WHERE length(quadkey) = 13
), edges AS (
    SELECT *, sign(sum(x1 * y2 - x2 * y1) OVER ring) * if(ring_no = 0, 1, -1) AS sense,
           min(x1) OVER ring AS ring_west, max(x1) OVER ring AS ring_east
    FROM outline_vertices
    WHERE layer = 'country' AND x2 IS NOT NULL
    WINDOW ring AS (PARTITION BY id, polygon_no, ring_no)
), banded AS (
    SELECT *, unnest(generate_series(floor(least(y1, y2) * 20)::INT, floor(greatest(y1, y2) * 20)::INT + 1)) AS band
    FROM edges
    WHERE y1 != y2
), pieces AS (
    SELECT quadkey, id, least(greatest(y1, south), north) AS ya, least(greatest(y2, south), north) AS yb,
           sense * (yb - ya) / (north - south) AS height,
           (x1 + (x2 - x1) * (ya - y1) / (y2 - y1) - west) / width AS ua,
           (x1 + (x2 - x1) * (yb - y1) / (y2 - y1) - west) / width AS ub,
           least(greatest(ua, 0), 1) AS ca, least(greatest(ub, 0), 1) AS cb
    FROM tiles JOIN banded ON band = floor(north * 20)::INT AND west BETWEEN ring_west - width AND ring_east
), shares AS (
    SELECT quadkey, id AS feature_id,
           sum(height * if(ca = cb, ca, ((cb - ca) * (ca + cb) / 2 + greatest(ub, 1) - greatest(ua, 1)) / (ub - ua)))
               AS area
    FROM pieces
    GROUP BY 1, 2
)
SELECT quadkey, feature_id, name_en AS country, if(area > 1 - 1e-9, 1, area) AS share
FROM shares JOIN boundaries USING (feature_id)
WHERE area >= 0.0001
