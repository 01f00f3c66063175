-- Which corners and centres lie strictly inside which outlines, by casting a ray east from each point.
-- uses: tile_positions, outline_vertices
WITH points AS (
    SELECT quadkey, 'corner' AS anchor, lon, lat FROM tile_positions WHERE zoom <= 13
    UNION ALL
    SELECT quadkey, 'centre', centre_lon, centre_lat FROM tile_positions WHERE zoom <= 13
), edges AS (
    SELECT *, unnest(generate_series(floor(least(y1, y2) * 20)::INT, floor(greatest(y1, y2) * 20)::INT)) AS band
    FROM outline_vertices
    WHERE x2 IS NOT NULL
), sides AS (
    SELECT *, (x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1) AS leftness
    FROM points JOIN edges ON band = floor(lat * 20)::INT AND lat BETWEEN least(y1, y2) AND greatest(y1, y2)
), rings AS (
    SELECT quadkey, anchor, layer, id, polygon_no, ring_no,
           count(*) FILTER ((y1 > lat) != (y2 > lat) AND (leftness > 0) = (y2 > y1)) % 2 = 1 AS encloses,
           bool_or(leftness = 0 AND lon BETWEEN least(x1, x2) AND greatest(x1, x2)) AS touches
    FROM sides
    GROUP BY ALL
), polygons AS (
    SELECT quadkey, anchor, layer, id, polygon_no,
           max(ring_no) FILTER (encloses) = 0 AS holds, bool_or(touches) AS touches
    FROM rings
    GROUP BY quadkey, anchor, layer, id, polygon_no
)
SELECT quadkey, anchor, layer, id
FROM polygons
GROUP BY ALL
HAVING bool_or(holds) AND NOT bool_or(touches)
