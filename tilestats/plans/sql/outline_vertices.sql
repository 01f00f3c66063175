-- Every vertex of both boundary layers, with the next one of its ring as (x2, y2).
-- uses: districts
WITH outlines AS (
    SELECT 'country' AS layer, feature_id AS id, geometry FROM boundaries
    UNION ALL
    SELECT 'district', district_id, geometry FROM districts
), polygons AS (
    SELECT layer, id, generate_subscripts(geometry, 1)::INT - 1 AS polygon_no, unnest(geometry) AS part FROM outlines
), rings AS (
    SELECT layer, id, polygon_no, generate_subscripts(part, 1)::INT - 1 AS ring_no, unnest(part) AS ring FROM polygons
)
SELECT layer, id, polygon_no, ring_no, generate_subscripts(ring, 1)::INT - 1 AS vertex_no,
       unnest([vertex[1] FOR vertex IN ring]) AS x1, unnest([vertex[2] FOR vertex IN ring]) AS y1,
       unnest([vertex[1] FOR vertex IN ring[2:]]) AS x2, unnest([vertex[2] FOR vertex IN ring[2:]]) AS y2
FROM rings
