-- The nearest named feature for each measured tile that is in none.
-- uses: tile_positions, tile_features, outline_vertices
WITH offshore AS (
    SELECT quadkey, lon, lat
    FROM tile_positions
    WHERE quadkey IN (SELECT left(quadkey, 13) FROM speed_tiles)
      AND quadkey NOT IN (SELECT quadkey FROM tile_features WHERE country IS NOT NULL)
), feet AS (
    SELECT *, ((lon - x1) * (x2 - x1) + (lat - y1) * (y2 - y1)) / nullif((x2 - x1) ^ 2 + (y2 - y1) ^ 2, 0) AS along,
           least(greatest(along, 0), 1) AS t
    FROM offshore
    JOIN outline_vertices ON lon >= least(x1, x2) - 1 AND lon <= greatest(x1, x2) + 1
                         AND lat >= least(y1, y2) - 1 AND lat <= greatest(y1, y2) + 1
    WHERE layer = 'country' AND x2 IS NOT NULL
), distances AS (
    SELECT quadkey, feature_id, name_en AS country,
           min(sqrt((x1 + t * (x2 - x1) - lon) ^ 2 + (y1 + t * (y2 - y1) - lat) ^ 2)) AS distance
    FROM feet JOIN boundaries ON id = feature_id
    WHERE name_en IS NOT NULL
    GROUP BY 1, 2, 3
), tied AS (
    FROM distances WHERE distance <= 0.5 QUALIFY distance <= min(distance) OVER (PARTITION BY quadkey) + 1e-9
)
SELECT quadkey, feature_id, country, if(distance < 1e-9, 0, distance) AS distance_deg
FROM offshore LEFT JOIN (FROM tied QUALIFY feature_id = min(feature_id) OVER (PARTITION BY quadkey)) USING (quadkey)
