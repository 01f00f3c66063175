-- Country vertices in Equal Earth metres.
-- uses: outline_vertices
WITH angles AS (
    SELECT *, sqrt((2 - 1 / 298.257223563) / 298.257223563) AS e, sin(radians(y1)) AS s,
           (1 - e * e) * (1 / (1 - e * e) + atanh(e) / e) AS polar_q,
           (1 - e * e) * (s / (1 - e * e * s * s) + atanh(e * s) / e) AS q,
           6378137 * sqrt(polar_q / 2) AS radius, asin(sqrt(3) * q / (2 * polar_q)) AS t
    FROM outline_vertices
    WHERE layer = 'country'
)
SELECT id AS feature_id, polygon_no, ring_no, vertex_no,
       2 * radius * radians(x1) * cos(t)
           / (sqrt(3) * (1.340264 - 3 * 0.081106 * t ^ 2 + 7 * 0.000893 * t ^ 6 + 9 * 0.003796 * t ^ 8)) AS x,
       radius * t * (1.340264 - 0.081106 * t ^ 2 + 0.000893 * t ^ 6 + 0.003796 * t ^ 8) AS y
FROM angles
